-- uses: invoice_lines_clean
SELECT product_id, any_value(description ORDER BY line_no) AS product_name,
       any_value(country ORDER BY line_no) AS category,
       any_value(unit_price ORDER BY line_no) AS unit_price
FROM invoice_lines_clean
GROUP BY product_id

-- uses: invoice_lines_clean
SELECT row_number() OVER (ORDER BY order_id, product_id) AS order_item_id, order_id, product_id,
       round(sum(quantity::VARCHAR::DECIMAL(38, 18)))::BIGINT AS quantity,
       any_value(unit_price ORDER BY line_no) AS unit_price
FROM invoice_lines_clean
GROUP BY order_id, product_id

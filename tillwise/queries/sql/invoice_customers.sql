-- uses: invoice_lines_clean
SELECT customer_id, '' AS first_name, '' AS last_name,
       'customer-' || customer_id || '@retail.local' AS email,
       min(invoiced_at)::DATE AS signup_date, any_value(country ORDER BY line_no) AS country
FROM invoice_lines_clean
GROUP BY customer_id

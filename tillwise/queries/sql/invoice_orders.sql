-- uses: invoice_lines_clean
SELECT order_id, any_value(customer_id ORDER BY line_no) AS customer_id,
       min(invoiced_at)::DATE AS order_date, status
FROM invoice_lines_clean
GROUP BY order_id, status

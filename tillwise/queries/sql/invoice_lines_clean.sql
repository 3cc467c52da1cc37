-- uses: invoice_lines_judged
SELECT line_no, invoice AS order_id, stock_code AS product_id, description,
       abs(numbers[1]) AS quantity, invoiced_at,
       round(try_cast(price AS DECIMAL(38, 20)), 2)::DECIMAL(12, 2) AS unit_price,
       round_even(numbers[3], 0)::BIGINT::VARCHAR AS customer_id, country,
       if(invoice LIKE 'C%', 'cancelled', 'completed') AS status
FROM invoice_lines_judged
WHERE failure IS NULL

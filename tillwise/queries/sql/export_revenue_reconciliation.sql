-- uses: invoice_lines_clean, invoice_orders, invoice_order_items
WITH behind_items AS (
    SELECT order_id, product_id, count(*) AS lines, sum(quantity * unit_price) AS amount,
           count(DISTINCT unit_price) AS prices
    FROM invoice_lines_clean
    GROUP BY ALL
)
SELECT date_trunc('month', order_date)::DATE AS month, status, sum(lines)::BIGINT AS line_rows,
       count(*) AS item_rows, sum(amount) AS line_amount, sum(quantity * unit_price) AS item_amount,
       count(*) FILTER (prices > 1) AS repriced_items
FROM invoice_order_items
JOIN behind_items USING (order_id, product_id)
JOIN invoice_orders USING (order_id)
GROUP BY ALL

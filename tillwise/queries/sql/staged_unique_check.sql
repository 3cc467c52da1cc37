-- uses: staged_cells, stored_keys
WITH staged AS (
    SELECT table_name, column_name, value, count(*) AS staged_rows,
           min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id
    FROM staged_cells
    WHERE value IS NOT NULL AND table_name || '.' || column_name IN (
        'customers.customer_id', 'customers.email', 'products.product_id', 'orders.order_id',
        'order_items.order_item_id')
    GROUP BY ALL
)
SELECT table_name, column_name, value AS key_value, staged_rows, coalesce(n, 0) AS stored_rows,
       first_batch_id, last_batch_id
FROM staged NATURAL LEFT JOIN (SELECT *, count(*) AS n FROM stored_keys GROUP BY ALL)
WHERE staged_rows + stored_rows > 1

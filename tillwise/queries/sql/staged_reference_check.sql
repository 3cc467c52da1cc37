-- uses: staged_cells, stored_keys
WITH links(table_name, column_name, parent) AS (
    VALUES ('orders', 'customer_id', 'customers'), ('order_items', 'order_id', 'orders'),
           ('order_items', 'product_id', 'products')
), known(parent, column_name, value) AS (
    SELECT * FROM stored_keys UNION SELECT table_name, column_name, value FROM staged_cells
)
SELECT table_name, batch_id, row_key, column_name, value AS missing_key
FROM staged_cells
JOIN links USING (table_name, column_name)
ANTI JOIN known USING (parent, column_name, value)
WHERE value IS NOT NULL

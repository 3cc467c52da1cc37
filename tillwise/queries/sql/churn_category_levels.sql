-- uses: churn_text_cells
SELECT DISTINCT column_name, value AS level,
       dense_rank() OVER (PARTITION BY column_name ORDER BY value) - 1 AS code
FROM churn_text_cells
WHERE value IS NOT NULL AND column_name != 'customer_id'

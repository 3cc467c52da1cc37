-- uses: churn_columns, churn_numeric_cells
WITH filled AS (
    SELECT * FROM churn_numeric_cells WHERE value IS NOT NULL
), pairs(col_a, col_b, x, y) AS (
    SELECT a.column_name, b.column_name, a.value, b.value
    FROM filled AS a JOIN filled AS b USING (row_no)
), grid(col_a, col_b) AS (
    SELECT a.column_name, b.column_name
    FROM churn_columns AS a JOIN churn_columns AS b USING (kind)
    WHERE kind = 'numeric'
)
SELECT col_a, col_b, count(x) AS pair_rows,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS corr
FROM grid LEFT JOIN pairs USING (col_a, col_b)
GROUP BY col_a, col_b

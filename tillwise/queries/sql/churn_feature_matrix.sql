-- uses: churn_columns, churn_numeric_cells, churn_text_cells
WITH cells(row_no, label, column_name, suffix, feature_value) AS (
    SELECT row_no, label, column_name, '', value FROM churn_numeric_cells
    UNION ALL
    SELECT row_no, label, column_name, '_' || coalesce(value, 'NA'), 1 FROM churn_text_cells
), encoded AS (
    SELECT * FROM cells JOIN churn_columns USING (column_name)
    WHERE is_feature AND label IS NOT NULL
    QUALIFY kind = 'numeric' OR suffix > min(suffix) OVER (PARTITION BY column_name)
)
SELECT row_no, (dense_rank() OVER (ORDER BY kind, column_no, suffix) - 1)::INT AS feature_index,
       column_name || suffix AS feature, feature_value
FROM encoded
QUALIFY feature_value != 0

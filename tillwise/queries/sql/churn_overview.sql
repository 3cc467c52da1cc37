-- uses: churn_columns, churn_numeric_cells, churn_text_cells
SELECT column_name, column_no, kind, count(row_no) AS total_rows, count(value) AS non_null_rows
FROM churn_columns LEFT JOIN (
    SELECT row_no, column_name, value FROM churn_text_cells
    UNION ALL SELECT row_no, column_name, value::VARCHAR FROM churn_numeric_cells
) USING (column_name)
GROUP BY ALL

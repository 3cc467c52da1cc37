-- uses: churn_columns, churn_text_cells
SELECT column_name, coalesce(sum(n), 0)::BIGINT AS value_count, count(value) AS distinct_count,
       first(value ORDER BY n DESC, value) AS top_value, max(n) AS top_count
FROM churn_columns LEFT JOIN (
    SELECT column_name, value, count(*) AS n
    FROM churn_text_cells WHERE value IS NOT NULL GROUP BY ALL
) USING (column_name)
WHERE kind = 'text'
GROUP BY column_name

-- uses: churn_columns, churn_text_cells, churn_overall_rate
SELECT column_name, value AS level, count(*) AS labelled_rows, sum(label)::BIGINT AS churned_rows,
       avg(label) AS churn_rate,
       avg(label) / (SELECT nullif(churn_rate, 0) FROM churn_overall_rate) AS lift
FROM churn_text_cells JOIN churn_columns USING (column_name)
WHERE is_feature AND value IS NOT NULL AND label IS NOT NULL
GROUP BY column_name, value

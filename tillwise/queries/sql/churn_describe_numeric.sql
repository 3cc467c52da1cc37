-- uses: churn_columns, churn_numeric_cells
SELECT column_name, count(value) AS value_count, avg(value) AS mean_value,
       stddev_samp(value) AS std_dev, min(value) AS min_value,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max_value
FROM churn_columns LEFT JOIN churn_numeric_cells USING (column_name)
WHERE kind = 'numeric'
GROUP BY column_name

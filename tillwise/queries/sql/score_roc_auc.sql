-- uses: churn_columns, churn_numeric_cells
-- The Mann-Whitney statistic, from mid-ranks.
WITH ranked AS (
    SELECT column_name, label, (rank() OVER scores + count(*) OVER scores) / 2 AS mid_rank
    FROM churn_numeric_cells
    WHERE value IS NOT NULL AND label IS NOT NULL
    WINDOW scores AS (PARTITION BY column_name ORDER BY value)
)
SELECT column_name AS score_column, count(*) FILTER (label = 1) AS positives,
       count(*) FILTER (label = 0) AS negatives,
       (avg(mid_rank) FILTER (label = 1) - (positives + 1) / 2) / nullif(negatives, 0) AS roc_auc
FROM churn_columns LEFT JOIN ranked USING (column_name)
WHERE kind = 'numeric' AND column_name != 'churn_binary'
GROUP BY column_name

-- uses: churn_numeric_cells
WITH steps AS (
    SELECT column_name, value, sum(label) AS up, sum(1 - label) AS across
    FROM churn_numeric_cells
    WHERE column_name IN ('churn_score', 'monthly_charges', 'total_charges')
      AND value IS NOT NULL AND label IS NOT NULL
    GROUP BY ALL
), points(score_column, threshold, true_positives, false_positives) AS (
    SELECT column_name, value, (sum(up) OVER curve)::BIGINT, (sum(across) OVER curve)::BIGINT
    FROM steps
    WINDOW curve AS (PARTITION BY column_name ORDER BY value DESC)
    QUALIFY row_number() OVER curve = 1
         OR [up, across] IS DISTINCT FROM lead([up, across]) OVER curve
    UNION ALL
    SELECT DISTINCT column_name, NULL, 0, 0 FROM steps
)
SELECT score_column,
       row_number() OVER (PARTITION BY score_column ORDER BY threshold DESC NULLS FIRST) - 1
           AS point_no,
       threshold, true_positives, false_positives,
       true_positives / nullif(max(true_positives) OVER (PARTITION BY score_column), 0) AS tpr,
       false_positives / nullif(max(false_positives) OVER (PARTITION BY score_column), 0) AS fpr
FROM points
QUALIFY tpr + fpr IS NOT NULL

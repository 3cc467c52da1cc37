-- uses: churn_clean
SELECT (row_number() OVER (ORDER BY count(*) DESC, churn_reason))::INT AS reason_rank,
       churn_reason, count(*) AS subscriber_count
FROM churn_clean
WHERE churn_reason IS NOT NULL
GROUP BY churn_reason
QUALIFY reason_rank <= 3

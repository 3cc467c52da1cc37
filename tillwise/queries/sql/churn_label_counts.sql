-- uses: churn_clean
SELECT churn, count(*) AS subscriber_count FROM churn_clean GROUP BY churn

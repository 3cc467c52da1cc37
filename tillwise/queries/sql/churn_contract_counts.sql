-- uses: churn_clean
SELECT contract, churn, count(*) AS subscriber_count
FROM churn_clean
WHERE contract IS NOT NULL AND churn IS NOT NULL
GROUP BY contract, churn

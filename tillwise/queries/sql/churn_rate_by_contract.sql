-- uses: churn_clean
SELECT contract, count(churn_binary) AS labelled_rows, avg(churn_binary) AS churn_rate
FROM churn_clean
WHERE contract IS NOT NULL
GROUP BY contract

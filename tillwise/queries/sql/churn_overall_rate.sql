-- uses: churn_clean
SELECT count(*) AS total_rows, count(churn_binary) AS labelled_rows,
       count(*) FILTER (churn_binary = 1) AS churned_rows, avg(churn_binary) AS churn_rate
FROM churn_clean

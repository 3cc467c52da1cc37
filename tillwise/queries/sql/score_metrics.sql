-- uses: churn_clean
SELECT count(*) FILTER (churn_score > 50 AND churn_binary = 1) AS true_positives,
       count(*) FILTER (churn_score > 50 AND churn_binary = 0) AS false_positives,
       count(*) FILTER (churn_score <= 50 AND churn_binary = 1) AS false_negatives,
       count(*) FILTER (churn_score <= 50 AND churn_binary = 0) AS true_negatives,
       coalesce(avg(((churn_score > 50) = (churn_binary = 1))::INT), 0) AS accuracy,
       coalesce(avg(churn_binary) FILTER (churn_score > 50), 0) AS "precision",
       coalesce(avg((churn_score > 50)::INT) FILTER (churn_binary = 1), 0) AS recall
FROM churn_clean

-- uses: subscribers_parsed, churn_clean
SELECT (SELECT count(*) FROM subscribers) AS raw_rows,
       (SELECT count(*) FROM subscribers) - count(*) AS repeated_rows,
       count(*) AS clean_rows,
       count(*) - count(tenure_months) AS missing_tenures,
       count(total_charges) - (SELECT count(total_charges) FROM subscribers_parsed)
           AS imputed_totals,
       count(*) - count(total_charges) AS missing_totals,
       count(*) - count(churn_binary) AS unlabelled_rows,
       (SELECT count(*) FROM (
           SELECT 1 FROM churn_clean GROUP BY customer_id HAVING count(customer_id) > 1
       )) AS repeated_ids
FROM churn_clean

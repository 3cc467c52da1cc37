-- uses: churn_clean
SELECT * FROM churn_clean ORDER BY row_no LIMIT 5

-- uses: churn_describe_text
SELECT column_name, distinct_count FROM churn_describe_text

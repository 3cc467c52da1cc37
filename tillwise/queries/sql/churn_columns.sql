-- The data columns of the cleaned table, in order.
WITH names(column_name, is_text, place) AS (
    SELECT column_name, column_type = 'VARCHAR', row_number() OVER () FROM (DESCRIBE subscribers)
    UNION ALL VALUES ('churn', true, 35), ('churn_binary', false, 36)
)
SELECT column_name, (place - 1)::INT AS column_no,
       if(is_text AND column_name NOT IN ('tenure_months', 'total_charges'), 'text', 'numeric')
           AS kind,
       column_name != 'customer_id' AND column_name NOT LIKE '%churn%' AS is_feature
FROM names
WHERE column_name != 'row_no'

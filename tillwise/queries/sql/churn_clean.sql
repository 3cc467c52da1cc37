-- uses: subscribers_parsed
WITH styled AS (
    SELECT *, bool_and(label IN ('0', '1', '0.0', '1.0')) OVER () AS digits FROM subscribers_parsed
)
SELECT * EXCLUDE (label, digits) REPLACE (
           coalesce(total_charges, round_even(monthly_charges * tenure_months * 100, 0) / 100)
           AS total_charges),
       CASE WHEN NOT digits THEN label WHEN label < '1' THEN 'No' WHEN label >= '1' THEN 'Yes' END
           AS churn,
       CASE churn WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS churn_binary
FROM styled

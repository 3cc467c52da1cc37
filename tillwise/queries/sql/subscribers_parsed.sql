-- uses: white_space
-- The first copy of every row, with finite numbers and the trimmed label.
WITH kept AS (
    SELECT min(row_no) AS row_no, * EXCLUDE (row_no) FROM subscribers GROUP BY ALL
), trimmed AS (
    SELECT *,
           [trim(field, spaces) FOR field IN [tenure_months, total_charges, churn_label]] AS fields,
           [if(field SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?',
               try_cast(field AS DOUBLE), NULL) FOR field IN fields] AS numbers
    FROM (SELECT *, (SELECT characters FROM white_space) AS spaces FROM kept)
)
SELECT * EXCLUDE (spaces, fields, numbers) REPLACE (
           if(isfinite(latitude), latitude, NULL) AS latitude,
           if(isfinite(longitude), longitude, NULL) AS longitude,
           if(isfinite(numbers[1]), numbers[1], NULL) AS tenure_months,
           if(isfinite(monthly_charges), monthly_charges, NULL) AS monthly_charges,
           if(isfinite(numbers[2]), numbers[2], NULL) AS total_charges),
       fields[3] AS label
FROM trimmed

-- uses: churn_clean
WITH classes AS (
    SELECT churn, stddev_samp(monthly_charges) * count(monthly_charges) ** -0.2 AS h,
           min(monthly_charges) - 3 * h AS low, max(monthly_charges) + 3 * h AS high,
           unnest(range(1, 201))::INT AS point_no
    FROM churn_clean
    GROUP BY churn
    HAVING count(DISTINCT monthly_charges) > 1
)
SELECT churn, point_no, charge,
       avg(exp(-(((charge - monthly_charges) / h) ** 2) / 2) / h / sqrt(2 * pi())) AS density
FROM (SELECT *, low + (high - low) * (point_no - 1) / 199 AS charge FROM classes)
JOIN churn_clean USING (churn)
GROUP BY ALL

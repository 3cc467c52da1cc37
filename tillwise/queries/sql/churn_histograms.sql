-- uses: churn_numeric_cells
WITH taken AS (
    SELECT column_name, round(value * 1e6)::HUGEINT AS millionths
    FROM churn_numeric_cells
    WHERE column_name IN ('tenure_months', 'monthly_charges') AND value IS NOT NULL
), bins AS (
    SELECT column_name, if(min(millionths) = max(millionths), 500000, 0) AS margin,
           min(millionths) - margin AS low, max(millionths) + margin - low AS width,
           unnest(range(1, 31))::INT AS bin_no
    FROM taken
    GROUP BY column_name
)
SELECT bins.column_name, bin_no, (low + (bin_no - 1) * width / 30) / 1e6 AS bin_start,
       (low + bin_no * width / 30) / 1e6 AS bin_end, count(millionths) AS subscriber_count
FROM bins LEFT JOIN taken ON taken.column_name = bins.column_name
    AND bin_no = least((millionths - low) * 30 // width + 1, 30)
GROUP BY ALL

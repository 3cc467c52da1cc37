-- uses: order_months, monthly_sales
WITH filled AS (
    SELECT month, coalesce(revenue, 0) AS revenue
    FROM order_months LEFT JOIN monthly_sales USING (month)
)
SELECT *, sum(revenue) OVER (ORDER BY month) AS cumulative_revenue,
       avg(revenue::DOUBLE) OVER (ORDER BY month ROWS 6 PRECEDING) AS seven_month_average
FROM filled

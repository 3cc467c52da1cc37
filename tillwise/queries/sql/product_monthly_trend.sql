-- uses: order_months, sold_items
WITH grid AS (
    SELECT product_id, unnest((SELECT list(month) FROM order_months)) AS month
    FROM (SELECT DISTINCT product_id FROM sold_items)
), filled AS (
    SELECT product_id, month, coalesce(sum(amount), 0) AS revenue
    FROM grid LEFT JOIN sold_items USING (product_id, month)
    GROUP BY ALL
)
SELECT *, sum(revenue) OVER months AS cumulative_revenue,
       avg(revenue::DOUBLE) OVER (months ROWS 6 PRECEDING) AS seven_month_average
FROM filled
WINDOW months AS (PARTITION BY product_id ORDER BY month)

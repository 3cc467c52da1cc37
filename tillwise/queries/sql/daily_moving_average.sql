-- uses: sold_items
WITH days AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
           AS order_date
    FROM sold_items
), filled AS (
    SELECT order_date, coalesce(sum(amount), 0) AS revenue
    FROM days LEFT JOIN sold_items USING (order_date)
    GROUP BY ALL
)
SELECT *, avg(revenue::DOUBLE) OVER (ORDER BY order_date ROWS 6 PRECEDING) AS moving_avg_7d
FROM filled

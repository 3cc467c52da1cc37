WITH visits AS (
    SELECT customer_id, order_date,
           date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE
               AS cohort_month
    FROM shop_orders
    WHERE status = 'completed'
), sized AS (
    SELECT *, count(DISTINCT customer_id) OVER (PARTITION BY cohort_month) AS members FROM visits
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS month_number,
       count(DISTINCT customer_id) AS retained_customers, max(members) AS cohort_customers,
       ((20000 * retained_customers + cohort_customers) // (2 * cohort_customers) * 0.0001)
           ::DECIMAL(5, 4) AS retention_rate
FROM sized
GROUP BY cohort_month, month_number

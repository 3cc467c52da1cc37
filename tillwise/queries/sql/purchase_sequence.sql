-- uses: sold_items
SELECT *, sum(revenue) OVER history AS customer_running_total,
       count(*) OVER history AS purchase_number,
       lag(revenue) OVER history AS previous_order_revenue,
       lead(order_date) OVER history AS next_order_date
FROM (SELECT order_id, customer_id, order_date, sum(amount) AS revenue FROM sold_items GROUP BY ALL)
WINDOW history AS (PARTITION BY customer_id ORDER BY order_date, order_id)

-- uses: sold_items
SELECT customer_id, sum(amount) AS revenue
FROM sold_items
WHERE year(order_date) >= 2024
GROUP BY customer_id

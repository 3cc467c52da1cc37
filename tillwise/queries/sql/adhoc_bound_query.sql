-- uses: sold_items, customer_revenue
SELECT country, category, count(DISTINCT customer_id) AS repeat_buyers, sum(amount) AS amount
FROM sold_items
JOIN shop_products USING (product_id)
JOIN shop_customers USING (customer_id)
JOIN customer_revenue USING (customer_id)
WHERE completed_orders > 1 AND year(order_date) >= 2024
GROUP BY country, category

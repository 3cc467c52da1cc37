-- uses: sold_items
SELECT category, month, sum(amount) AS revenue, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) AS customers
FROM sold_items JOIN shop_products USING (product_id)
GROUP BY category, month

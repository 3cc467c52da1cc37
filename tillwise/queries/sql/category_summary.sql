-- uses: sold_items
SELECT category, count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS units,
       sum(amount) AS revenue, avg(unit_price::DOUBLE) AS avg_item_price,
       min(unit_price) AS min_item_price, max(unit_price) AS max_item_price
FROM sold_items JOIN (SELECT product_id, category FROM shop_products) USING (product_id)
GROUP BY category
HAVING revenue > 100

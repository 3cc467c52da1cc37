-- uses: sold_items
SELECT month, sum(amount) AS revenue, count(DISTINCT order_id) AS orders,
       sum(quantity)::BIGINT AS units
FROM sold_items
GROUP BY month

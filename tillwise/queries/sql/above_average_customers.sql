-- uses: sold_items
SELECT customer_id, sum(amount) AS revenue
FROM sold_items
GROUP BY customer_id
QUALIFY revenue * count(*) OVER () > sum(revenue) OVER ()

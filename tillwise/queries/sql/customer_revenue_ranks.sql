-- uses: sold_items
SELECT customer_id, sum(amount) AS revenue, rank() OVER best AS revenue_rank,
       dense_rank() OVER best AS dense_revenue_rank
FROM sold_items SEMI JOIN shop_customers USING (customer_id)
GROUP BY customer_id
WINDOW best AS (ORDER BY sum(amount) DESC)

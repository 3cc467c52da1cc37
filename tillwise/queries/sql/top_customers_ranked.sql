-- uses: customer_revenue_ranks, sold_items
SELECT customer_id, first_name, last_name, revenue, count(DISTINCT order_id) AS completed_orders,
       revenue_rank, dense_revenue_rank
FROM (SELECT * FROM customer_revenue_ranks ORDER BY revenue_rank, customer_id LIMIT 10)
JOIN shop_customers USING (customer_id)
JOIN sold_items USING (customer_id)
GROUP BY ALL

-- uses: customer_revenue
SELECT * FROM customer_revenue ORDER BY revenue DESC, customer_id LIMIT 10

SELECT customer_id, email, order_id FROM shop_customers LEFT JOIN shop_orders USING (customer_id)

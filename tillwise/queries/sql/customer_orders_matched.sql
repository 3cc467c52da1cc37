SELECT customer_id, email, order_id, order_date
FROM shop_customers JOIN shop_orders USING (customer_id)

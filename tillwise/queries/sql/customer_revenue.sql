-- uses: sold_items
SELECT customer_id, first_name, last_name, email,
       (SELECT coalesce(sum(amount), 0) FROM sold_items
        WHERE customer_id = buyer.customer_id) AS revenue,
       (SELECT count(*) FROM shop_orders
        WHERE customer_id = buyer.customer_id AND status = 'completed') AS completed_orders
FROM shop_customers AS buyer

WITH counts(table_name, total_rows, good_rows, repeated_keys, missing_parents) AS (
    SELECT 'customers', count(*),
           count(customer_id || first_name || last_name || email || signup_date || country),
           (SELECT count(*) FROM (
               SELECT 1 FROM shop_customers GROUP BY customer_id HAVING count(customer_id) > 1
               UNION ALL SELECT 1 FROM shop_customers GROUP BY email HAVING count(email) > 1)),
           0
    FROM shop_customers
    UNION ALL
    SELECT 'products', count(*),
           count(product_id || product_name || category) FILTER (unit_price >= 0),
           (SELECT count(*) FROM (
               SELECT 1 FROM shop_products GROUP BY product_id HAVING count(product_id) > 1)),
           0
    FROM shop_products
    UNION ALL
    SELECT 'orders', count(*),
           count(order_id || customer_id || order_date)
               FILTER (status IN ('pending', 'completed', 'cancelled', 'refunded')),
           (SELECT count(*) FROM (
               SELECT 1 FROM shop_orders GROUP BY order_id HAVING count(order_id) > 1)),
           (SELECT count(customer_id) FROM shop_orders ANTI JOIN shop_customers USING (customer_id))
    FROM shop_orders
    UNION ALL
    SELECT 'order_items', count(*),
           count(order_item_id || order_id || product_id) FILTER (quantity > 0 AND unit_price >= 0),
           (SELECT count(*) FROM (
               SELECT 1 FROM shop_order_items
               GROUP BY order_item_id HAVING count(order_item_id) > 1)),
           (SELECT count(order_id) FROM shop_order_items ANTI JOIN shop_orders USING (order_id))
           + (SELECT count(product_id)
              FROM shop_order_items ANTI JOIN shop_products USING (product_id))
    FROM shop_order_items
)
SELECT table_name, total_rows, total_rows - good_rows AS bad_rows, repeated_keys, missing_parents
FROM counts

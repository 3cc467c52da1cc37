-- Every value of the stored tables' unique columns, as text.
SELECT 'customers' AS table_name, 'customer_id' AS column_name, customer_id AS value
FROM shop_customers
UNION ALL SELECT 'customers', 'email', email FROM shop_customers
UNION ALL SELECT 'products', 'product_id', product_id FROM shop_products
UNION ALL SELECT 'orders', 'order_id', order_id FROM shop_orders
UNION ALL SELECT 'order_items', 'order_item_id', order_item_id::VARCHAR FROM shop_order_items

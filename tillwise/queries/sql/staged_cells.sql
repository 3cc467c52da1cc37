-- Every cell of the staged tables as text, with its row's batch and key.
WITH rows(table_name, batch_id, row_key, cells) AS (
    SELECT 'customers', batch_id, customer_id, MAP {
        'customer_id': customer_id, 'first_name': first_name, 'last_name': last_name,
        'email': email, 'signup_date': signup_date::VARCHAR, 'country': country}
    FROM staged_customers
    UNION ALL
    SELECT 'products', batch_id, product_id, MAP {
        'product_id': product_id, 'product_name': product_name, 'category': category,
        'unit_price': unit_price::VARCHAR}
    FROM staged_products
    UNION ALL
    SELECT 'orders', batch_id, order_id, MAP {
        'order_id': order_id, 'customer_id': customer_id, 'order_date': order_date::VARCHAR,
        'status': status}
    FROM staged_orders
    UNION ALL
    SELECT 'order_items', batch_id, order_item_id::VARCHAR, MAP {
        'order_item_id': order_item_id::VARCHAR, 'order_id': order_id, 'product_id': product_id,
        'quantity': quantity::VARCHAR, 'unit_price': unit_price::VARCHAR}
    FROM staged_order_items
)
SELECT table_name, batch_id, row_key, unnest(map_keys(cells)) AS column_name,
       unnest(map_values(cells)) AS value
FROM rows

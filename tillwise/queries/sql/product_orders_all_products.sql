SELECT product_id, product_name, order_id
FROM shop_products LEFT JOIN shop_order_items USING (product_id)

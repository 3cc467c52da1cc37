SELECT order_id, status, count(order_item_id) AS item_rows,
       coalesce(sum(quantity * unit_price::DECIMAL(24, 2)), 0) AS amount
FROM shop_orders FULL JOIN shop_order_items USING (order_id)
WHERE status IS DISTINCT FROM 'cancelled'
GROUP BY ALL

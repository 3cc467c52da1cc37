SELECT status, date_trunc('month', order_date)::DATE AS month, count(DISTINCT order_id) AS orders,
       count(order_item_id) AS item_rows,
       coalesce(sum(quantity * unit_price::DECIMAL(24, 2)), 0) AS amount
FROM shop_orders LEFT JOIN shop_order_items USING (order_id)
GROUP BY ALL

-- The items of completed orders, each with its order's buyer and date.
SELECT item.*, item.quantity * item.unit_price::DECIMAL(24, 2) AS amount,
       sale.customer_id, sale.order_date, date_trunc('month', sale.order_date)::DATE AS month
FROM shop_order_items AS item
JOIN shop_orders AS sale ON sale.order_id = item.order_id AND sale.status = 'completed'

SELECT *, row_number() OVER (ORDER BY (order_date, order_id) DESC) AS sort_position,
       (sort_position + 9) // 10 AS page_no
FROM shop_orders
WHERE year(order_date) >= 2024 AND status = 'completed'

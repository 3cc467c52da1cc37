SELECT run_no, status, count(order_id) AS affected_rows,
       (sum(count(order_id)) OVER (ORDER BY run_no))::BIGINT AS table_rows
FROM (VALUES (1, 'cancelled'), (2, 'refunded'), (3, 'x'' OR ''1''=''1')) AS runs(run_no, status)
LEFT JOIN (SELECT * FROM shop_orders WHERE year(order_date) < 2024) USING (status)
GROUP BY run_no, status

-- Every month from the first order of any status to the last.
SELECT unnest(generate_series(
    date_trunc('month', min(order_date))::TIMESTAMP, max(order_date)::TIMESTAMP, INTERVAL 1 MONTH
))::DATE AS month
FROM shop_orders

SELECT known.customer_id, incoming.order_id,
       CASE WHEN incoming.batch_id IS NULL THEN 'customer_only'
            WHEN known.customer_id IS NULL THEN 'order_only'
            ELSE 'both' END AS side
FROM shop_customers AS known
FULL JOIN staged_orders AS incoming ON incoming.customer_id = known.customer_id

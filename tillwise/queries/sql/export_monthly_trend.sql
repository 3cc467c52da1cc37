-- uses: invoice_orders as shop_orders, invoice_order_items as shop_order_items, monthly_trend
SELECT * FROM monthly_trend

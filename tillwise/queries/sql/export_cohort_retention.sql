-- uses: invoice_orders as shop_orders, cohort_retention
SELECT * FROM cohort_retention

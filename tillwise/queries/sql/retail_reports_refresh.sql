-- uses: monthly_sales, customer_revenue, product_performance, category_summary
-- uses: purchase_sequence, above_average_customers, monthly_trend, top_customers_ranked
-- uses: daily_moving_average, cohort_retention
WITH totals(report, row_count, revenue) AS (
    SELECT 'monthly_sales', count(*), sum(revenue) FROM monthly_sales
    UNION ALL SELECT 'customer_revenue', count(*), sum(revenue) FROM customer_revenue
    UNION ALL SELECT 'product_performance', count(*), sum(revenue) FROM product_performance
    UNION ALL SELECT 'category_summary', count(*), sum(revenue) FROM category_summary
    UNION ALL SELECT 'purchase_sequence', count(*), sum(revenue) FROM purchase_sequence
    UNION ALL SELECT 'above_average_customers', count(*), sum(revenue) FROM above_average_customers
    UNION ALL SELECT 'monthly_trend', count(*), sum(revenue) FROM monthly_trend
    UNION ALL SELECT 'top_customers_ranked', count(*), sum(revenue) FROM top_customers_ranked
    UNION ALL SELECT 'daily_moving_average', count(*), sum(revenue) FROM daily_moving_average
)
SELECT report, row_count, coalesce(revenue, 0) AS revenue_total FROM totals
UNION ALL SELECT 'cohort_retention', count(*), NULL FROM cohort_retention

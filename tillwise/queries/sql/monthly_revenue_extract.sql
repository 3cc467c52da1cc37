-- uses: monthly_sales
SELECT month, revenue FROM monthly_sales WHERE year(month) >= 2024

-- uses: sold_items
SELECT product_id, product_name, category, coalesce(sum(quantity), 0)::BIGINT AS units_sold,
       coalesce(sum(amount), 0) AS revenue
FROM shop_products LEFT JOIN sold_items USING (product_id)
GROUP BY ALL

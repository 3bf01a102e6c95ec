SELECT CASE grouping(category, subcategory, product_key)
           WHEN 0 THEN 'product' WHEN 1 THEN 'subcategory' WHEN 3 THEN 'category' ELSE 'total' END AS level,
       category, subcategory, product_key, product_name, coalesce(sum(line_total), 0) AS revenue,
       coalesce(sum(order_qty), 0)::BIGINT AS units, count(*) AS lines
FROM fact_sales JOIN dim_product USING (product_key)
GROUP BY ROLLUP (category, subcategory, (product_key, product_name))
HAVING count(*) > 0

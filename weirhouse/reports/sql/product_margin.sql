SELECT product_key, product_name, sum(line_total) AS revenue, sum(order_qty * standard_cost::DECIMAL(38, 4)) AS cogs,
       revenue - cogs AS gross_margin, (100 * gross_margin)::DOUBLE / nullif(revenue, 0)::DOUBLE AS margin_pct
FROM fact_sales JOIN dim_product USING (product_key) GROUP BY product_key, product_name

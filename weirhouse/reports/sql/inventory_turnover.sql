SELECT category, cogs, avg_on_hand, cogs::DOUBLE / nullif(avg_on_hand, 0) AS turnover
FROM (SELECT category, sum(order_qty * standard_cost::DECIMAL(38, 4)) AS cogs
      FROM fact_sales JOIN dim_product USING (product_key) GROUP BY ALL)
FULL JOIN (SELECT category, avg(quantity_on_hand) AS avg_on_hand
           FROM fact_inventory JOIN dim_product USING (product_key) GROUP BY ALL) USING (category)

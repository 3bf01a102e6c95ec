SELECT sales_line_id, strftime(order_date, '%Y%m%d')::BIGINT AS date_key, coalesce(customer_key, -1) AS customer_key,
       coalesce(territory_key, -1) AS territory_key, coalesce(product_key, -1) AS product_key,
       ch.member_key AS channel_key, so.member_key AS source_key, salesorderid AS sales_order_id,
       order_qty, unit_price, unit_price_discount, line_total, 1::BIGINT AS sales_count
FROM silver_sales_lines s
LEFT JOIN dim_customer USING (customer_id)
LEFT JOIN dim_territory USING (territory_id)
LEFT JOIN dim_product USING (product_id)
JOIN dim_code_tables ch ON ch.dimension = 'dim_channel' AND ch.member = s.channel
JOIN dim_code_tables so ON so.dimension = 'dim_source' AND so.member = s.source_type
WHERE order_date IS NOT NULL

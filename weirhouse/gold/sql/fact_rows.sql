SELECT 'fact_sales' AS fact_table, sales_line_id AS natural_key, date_key, product_key,
       line_total::DECIMAL(38, 4) AS measure
FROM fact_sales
UNION ALL SELECT 'fact_sentiment', tweet_id, date_key, product_key, engagement_total FROM fact_sentiment
UNION ALL SELECT 'fact_inventory', inv_bk, date_key, product_key, quantity_on_hand FROM fact_inventory

WITH cells (table_name, cell) AS (
    SELECT 'dim_product', unnest([('product_name', 255, product_name), ('product_number', 50, product_number),
        ('color', 50, color), ('size', 50, size), ('category', 100, category), ('subcategory', 100, subcategory)])
    FROM dim_product
    UNION ALL
    SELECT 'dim_territory', unnest([('territory_name', 50, territory_name),
        ('country_region_code', 10, country_region_code), ('territory_group', 50, territory_group)])
    FROM dim_territory
    UNION ALL
    SELECT 'dim_location', unnest([('location_name', 50, location_name), ('cost_rate', 6, trunc(abs(cost_rate))::VARCHAR)])
    FROM dim_location
    UNION ALL SELECT 'dim_author', ('screen_name', 100, screen_name) FROM dim_author
    UNION ALL SELECT 'dim_tweet_context', unnest([('lang', 10, lang), ('source_app', 50, source_app)]) FROM dim_tweet_context
    UNION ALL SELECT 'fact_sales', ('sales_line_id', 40, sales_line_id) FROM fact_sales
    UNION ALL SELECT 'fact_sentiment', ('tweet_id', 32, tweet_id) FROM fact_sentiment
    UNION ALL SELECT 'fact_inventory', ('inv_bk', 40, inv_bk) FROM fact_inventory
)
SELECT table_name, cell[1] AS column_name, cell[2]::BIGINT AS max_allowed, max(length(cell[3])) AS max_found,
       count(*) FILTER (length(cell[3]) > cell[2]) AS violations
FROM cells GROUP BY ALL

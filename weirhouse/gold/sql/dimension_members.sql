SELECT 'dim_date' AS table_name, 'date_key' AS column_name, date_key AS member_key FROM dim_date
UNION ALL SELECT 'dim_product', 'product_key', product_key FROM dim_product
UNION ALL SELECT 'dim_customer', 'customer_key', customer_key FROM dim_customer
UNION ALL SELECT 'dim_territory', 'territory_key', territory_key FROM dim_territory
UNION ALL SELECT 'dim_location', 'location_key', location_key FROM dim_location
UNION ALL SELECT 'dim_author', 'author_key', author_key FROM dim_author
UNION ALL SELECT 'dim_tweet_context', 'context_key', context_key FROM dim_tweet_context
UNION ALL SELECT dimension, dimension[5:] || '_key', member_key FROM dim_code_tables

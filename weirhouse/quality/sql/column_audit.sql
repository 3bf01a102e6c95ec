WITH cells AS (
    SELECT 'fact_sales' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_sales) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'fact_sentiment', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_sentiment) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'fact_inventory', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_inventory) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'dim_date', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_date) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'dim_product', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_product) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'dim_customer', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_customer) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'dim_territory', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_territory) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'dim_location', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_location) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'dim_author', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_author) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'dim_tweet_context', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_tweet_context) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       count(*) FILTER (cell = if(ends_with(column_name, '_key'), '-1', 'Unknown')) AS unknown_count,
       distinct_count = 1 AND null_count = 0 AS is_constant
FROM cells GROUP BY table_name, column_name

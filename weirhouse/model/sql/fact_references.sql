SELECT 'fact_sales' AS fact_table, * FROM (
    UNPIVOT (SELECT COLUMNS('_key$') FROM fact_sales) ON COLUMNS(*) INTO NAME column_name VALUE member_key)
UNION ALL
SELECT 'fact_sentiment', * FROM (UNPIVOT (SELECT COLUMNS('_key$') FROM fact_sentiment) ON COLUMNS(*))
UNION ALL
SELECT 'fact_inventory', * FROM (UNPIVOT (SELECT COLUMNS('_key$') FROM fact_inventory) ON COLUMNS(*))

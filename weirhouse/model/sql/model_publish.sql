SELECT table_name, column_name AS primary_key, count(*) AS row_count, count(DISTINCT member_key) AS distinct_keys,
       min(member_key) AS min_key, max(member_key) AS max_key, 0::BIGINT AS foreign_keys
FROM dimension_members GROUP BY table_name, column_name
UNION ALL
SELECT fact_table, primary_key, count(date_key), count(date_key), nullif(least(count(date_key), 1), 0),
       nullif(count(date_key), 0), foreign_keys
FROM (VALUES ('fact_sales', 'sales_key', 6), ('fact_sentiment', 'sentiment_fact_key', 6),
             ('fact_inventory', 'inventory_key', 3)) facts (fact_table, primary_key, foreign_keys)
LEFT JOIN fact_rows USING (fact_table)
GROUP BY fact_table, primary_key, foreign_keys

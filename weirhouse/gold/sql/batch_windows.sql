WITH anchored AS (
    SELECT preset, as_of IS NOT NULL AS as_of_given, coalesce(as_of, last_day) AS anchor,
           CASE preset WHEN 'full' THEN first_day WHEN 'today' THEN anchor WHEN 'last7' THEN anchor - 6
                       WHEN 'last30' THEN anchor - 29 ELSE DATE '2024-01-01' END AS start_date,
           anchor AS end_date
    FROM sales_period,
         (VALUES ('full'), ('today'), ('last7'), ('last30'), ('custom')) presets (preset),
         (VALUES (NULL), (DATE '2024-12-31')) dates (as_of)
)
SELECT *,
       CASE preset WHEN 'full' THEN 'full<= ' WHEN 'today' THEN 'today:'
                   WHEN 'custom' THEN 'custom:' || start_date || '..' ELSE preset || '@' END || anchor AS label,
       (SELECT count(*) FROM silver_sales_lines WHERE order_date::DATE BETWEEN start_date AND end_date) AS sales_rows,
       (SELECT count(*) FROM silver_tweets WHERE event_date BETWEEN start_date AND end_date) AS tweet_rows,
       (SELECT count(*) FROM silver_inventory
        WHERE preset = 'full' OR modifieddate::DATE BETWEEN start_date AND end_date) AS inventory_rows
FROM anchored

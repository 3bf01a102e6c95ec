SELECT row_number() OVER (ORDER BY id NULLS LAST) AS location_key, id AS location_id, name AS location_name,
       costrate AS cost_rate
FROM silver_lookup_tables WHERE table_name = 'location'
UNION ALL
SELECT -1, NULL, 'Unknown', 0

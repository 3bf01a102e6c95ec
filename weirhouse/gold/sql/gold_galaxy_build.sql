SELECT table_name, count(*) AS row_count, sum(member_key)::BIGINT AS key_total, NULL::DECIMAL(38, 4) AS measure_total
FROM dimension_members WHERE table_name <> 'dim_location' GROUP BY table_name
UNION ALL
SELECT fact_table, count(date_key), coalesce(sum(product_key), 0)::BIGINT, coalesce(sum(measure), 0)
FROM fact_names LEFT JOIN (SELECT * FROM fact_rows WHERE date_key <= 20241231) USING (fact_table)
WHERE fact_table <> 'fact_inventory' GROUP BY fact_table

SELECT row_number() OVER (ORDER BY id NULLS LAST) AS territory_key, id AS territory_id, name AS territory_name,
       countryregioncode AS country_region_code, territorygroup AS territory_group
FROM silver_lookup_tables WHERE table_name = 'salesterritory'
UNION ALL
SELECT -1, NULL, 'Unknown', 'Unknown', 'Unknown'

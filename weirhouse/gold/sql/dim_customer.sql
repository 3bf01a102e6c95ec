SELECT row_number() OVER (ORDER BY customerid NULLS LAST) AS customer_key, customerid AS customer_id,
       CASE WHEN personid IS NOT NULL THEN 'Individual' WHEN storeid IS NOT NULL THEN 'Store' ELSE 'Unknown' END AS customer_type,
       territoryid AS territory_id
FROM silver_customers
UNION ALL
SELECT -1, NULL, 'Unknown', NULL

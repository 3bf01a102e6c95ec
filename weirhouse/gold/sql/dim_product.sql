SELECT row_number() OVER (ORDER BY productid NULLS LAST) AS product_key, productid AS product_id, p.name AS product_name,
       productnumber AS product_number, color, size, coalesce(c.name, 'Components') AS category,
       coalesce(s.name, 'Other Components') AS subcategory, standardcost AS standard_cost, listprice AS list_price
FROM silver_products p
LEFT JOIN silver_lookup_tables s ON s.table_name = 'productsubcategory' AND s.id = p.productsubcategoryid
LEFT JOIN silver_lookup_tables c ON c.table_name = 'productcategory' AND c.id = s.parent_id
UNION ALL
SELECT -1, NULL, 'Unknown', 'Unknown', NULL, NULL, 'Unknown', 'Unknown', 0, 0

WITH measured (table_name, row_count, raw_rows, amount_total) AS (
    SELECT 'salesorderheader', count(*), (SELECT count(*) FROM salesorderheader), sum(totaldue) FROM silver_order_headers
    UNION ALL
    SELECT 'salesorderdetail', count(*), (SELECT count(*) FROM salesorderdetail), sum(line_total) FROM silver_order_lines
    UNION ALL
    SELECT 'customer', count(*), (SELECT count(*) FROM salescustomer), NULL FROM silver_customers
    UNION ALL
    SELECT 'product', count(*), (SELECT count(*) FROM product), sum(listprice) FROM silver_products
    UNION ALL
    SELECT 'productsubcategory', count(*), (SELECT count(*) FROM productsubcategory), NULL
    FROM silver_lookup_tables WHERE table_name = 'productsubcategory'
    UNION ALL
    SELECT 'productcategory', count(*), (SELECT count(*) FROM productcategory), NULL
    FROM silver_lookup_tables WHERE table_name = 'productcategory'
    UNION ALL
    SELECT 'salesterritory', count(*), (SELECT count(*) FROM salesterritory), NULL
    FROM silver_lookup_tables WHERE table_name = 'salesterritory'
    UNION ALL
    SELECT 'sales', count(*), NULL, sum(line_total) FROM silver_sales_lines
)
SELECT table_name, row_count, raw_rows - row_count AS repeats_dropped, amount_total FROM measured

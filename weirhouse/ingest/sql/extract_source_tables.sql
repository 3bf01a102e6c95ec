WITH records (table_name, cells) AS (
    SELECT 'salesorderheader', concat(*COLUMNS(*)) FROM salesorderheader
    UNION ALL SELECT 'salesorderdetail', concat(*COLUMNS(*)) FROM salesorderdetail
    UNION ALL SELECT 'salescustomer', concat(*COLUMNS(*)) FROM salescustomer
    UNION ALL SELECT 'product', concat(*COLUMNS(*)) FROM product
    UNION ALL SELECT 'productsubcategory', concat(*COLUMNS(*)) FROM productsubcategory
    UNION ALL SELECT 'productcategory', concat(*COLUMNS(*)) FROM productcategory
    UNION ALL SELECT 'salesterritory', concat(*COLUMNS(*)) FROM salesterritory
    UNION ALL SELECT 'productinventory', concat(*COLUMNS(*)) FROM productinventory
    UNION ALL SELECT 'stocklocation', concat(*COLUMNS(*)) FROM stocklocation
)
SELECT table_name, 'ok' AS status, count(*) AS row_count, sum(length(cells))::BIGINT AS cell_chars FROM records GROUP BY table_name
UNION ALL
SELECT 'shipmethod', 'failed', NULL, NULL

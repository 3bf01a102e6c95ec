WITH keyed (table_name, ids, row_no, content) AS (
    SELECT 'salesorderheader', [as_integer(salesorderid)], row_no, [*COLUMNS(* EXCLUDE (row_no, salesorderid))]
    FROM salesorderheader
    UNION ALL
    SELECT 'salesorderdetail', [as_integer(salesorderdetailid)], row_no, [*COLUMNS(* EXCLUDE (row_no, salesorderdetailid))]
    FROM salesorderdetail
    UNION ALL
    SELECT 'salescustomer', [as_integer(customerid)], row_no, [*COLUMNS(* EXCLUDE (row_no, customerid))] FROM salescustomer
    UNION ALL
    SELECT 'product', [as_integer(productid)], row_no, [*COLUMNS(* EXCLUDE (row_no, productid))] FROM product
    UNION ALL
    SELECT 'productinventory', [as_integer(productid), as_integer(locationid)], row_no,
           [*COLUMNS(* EXCLUDE (row_no, productid, locationid))]
    FROM productinventory
)
SELECT table_name, array_to_string([coalesce(id::VARCHAR, '<NA>') FOR id IN ids], '_') AS natural_key, count(*) AS row_count,
       count(DISTINCT content) AS versions, min(row_no) AS kept_row_no
FROM keyed GROUP BY table_name, ids HAVING count(*) > 1

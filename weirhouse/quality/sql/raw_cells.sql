SELECT 'salesorderheader' AS table_name, *
FROM salesorderheader UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
UNION ALL
SELECT 'salesorderdetail', *
FROM salesorderdetail UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
UNION ALL
SELECT 'salescustomer', *
FROM salescustomer UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
UNION ALL
SELECT 'product', *
FROM product UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
UNION ALL
SELECT 'productinventory', *
FROM productinventory UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))

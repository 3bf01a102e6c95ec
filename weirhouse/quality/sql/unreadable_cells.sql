WITH rules AS (
    SELECT table_name, expected, unnest(names) AS column_name
    FROM (VALUES
        ('salesorderheader', 'integer', ['salesorderid', 'customerid', 'salespersonid', 'territoryid']),
        ('salesorderheader', 'time', ['orderdate', 'duedate', 'shipdate']),
        ('salesorderheader', 'amount', ['subtotal', 'taxamt', 'freight', 'totaldue']),
        ('salesorderdetail', 'integer', ['salesorderdetailid', 'salesorderid', 'productid', 'orderqty']),
        ('salesorderdetail', 'amount', ['unitprice', 'unitpricediscount']),
        ('salescustomer', 'integer', ['customerid', 'personid', 'storeid', 'territoryid']),
        ('product', 'integer', ['productid', 'productsubcategoryid']),
        ('product', 'amount', ['standardcost', 'listprice']),
        ('productinventory', 'integer', ['productid', 'locationid', 'quantity']),
        ('productinventory', 'time', ['modifieddate'])) declared (table_name, expected, names)
)
SELECT table_name, row_no, column_name, expected, raw_value
FROM raw_cells JOIN rules USING (table_name, column_name)
WHERE trim(as_text(raw_value), ' ') <> ''
  AND CASE expected WHEN 'integer' THEN as_integer(raw_value) IS NULL WHEN 'amount' THEN as_amount(raw_value) IS NULL
                    ELSE as_time(raw_value) IS NULL END

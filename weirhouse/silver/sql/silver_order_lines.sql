WITH typed AS (
    SELECT as_integer(salesorderdetailid) AS salesorderdetailid, as_integer(salesorderid) AS salesorderid,
           as_integer(orderqty) AS orderqty, as_integer(productid) AS productid, as_amount(unitprice) AS unitprice,
           coalesce(as_amount(unitpricediscount), 0) AS unitpricediscount, row_no
    FROM salesorderdetail
)
SELECT * EXCLUDE (row_no),
       TRY(round(orderqty * unitprice::DECIMAL(38, 4) * (1 - unitpricediscount), 4)::DECIMAL(18, 4)) AS line_total,
       row_no
FROM typed
QUALIFY row_no = min(row_no) OVER (PARTITION BY salesorderdetailid)

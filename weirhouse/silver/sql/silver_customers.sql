SELECT as_integer(c.customerid) AS customerid, as_integer(personid) AS personid, as_integer(storeid) AS storeid,
       as_integer(territoryid) AS territoryid, row_no
FROM salescustomer c
QUALIFY row_no = min(row_no) OVER (PARTITION BY as_integer(c.customerid))

SELECT as_integer(h.salesorderid) AS salesorderid,
       as_time(orderdate) AS orderdate, as_time(duedate) AS duedate, as_time(shipdate) AS shipdate,
       lower(tidy(onlineorderflag)) IN ('true', '1', 't') AS onlineorderflag,
       as_integer(customerid) AS customerid, as_integer(salespersonid) AS salespersonid,
       as_integer(territoryid) AS territoryid,
       as_amount(subtotal) AS subtotal, as_amount(taxamt) AS taxamt,
       as_amount(freight) AS freight, as_amount(totaldue) AS totaldue, row_no
FROM salesorderheader h
QUALIFY row_no = min(row_no) OVER (PARTITION BY as_integer(h.salesorderid))

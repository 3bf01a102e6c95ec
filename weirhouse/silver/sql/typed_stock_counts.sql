SELECT as_integer(productid) AS productid, as_integer(locationid) AS locationid, as_integer(quantity) AS quantity,
       as_time(modifieddate) AS modifieddate, row_no
FROM productinventory

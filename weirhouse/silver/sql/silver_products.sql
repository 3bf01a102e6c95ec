SELECT as_integer(p.productid) AS productid, as_text(name) AS name, as_text(productnumber) AS productnumber,
       as_text(color) AS color, as_text(size) AS size,
       as_amount(standardcost) AS standardcost, as_amount(listprice) AS listprice,
       as_integer(productsubcategoryid) AS productsubcategoryid, row_no
FROM product p
QUALIFY row_no = min(row_no) OVER (PARTITION BY as_integer(p.productid))

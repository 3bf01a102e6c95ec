WITH products AS (
    SELECT tidy(productid) AS id, tidy(name) AS label, tidy(productnumber) AS code, replace(tidy(listprice), ',', '') AS listed
    FROM product QUALIFY row_no = max(row_no) OVER (PARTITION BY id)
), territories AS (
    SELECT tidy(territoryid) AS written, as_integer(written) AS area, tidy(name) AS label
    FROM salesterritory QUALIFY row_no = max(row_no) OVER (PARTITION BY area)
), details AS (
    SELECT row_no, tidy(salesorderid) AS order_id, tidy(productid) AS id, replace(tidy(orderqty), ',', '') AS ordered,
           replace(tidy(unitprice), ',', '') AS price, replace(tidy(unitpricediscount), ',', '') AS rebate
    FROM salesorderdetail
), priced AS (
    SELECT row_no, order_id, coalesce(label, 'Product ' || id) AS name, coalesce(code, id) AS number,
           trunc(coalesce(as_amount(ordered), 0))::BIGINT AS qty, coalesce(as_amount(price), as_amount(listed), 0) AS unit,
           coalesce(as_amount(rebate), 0) AS discount,
           TRY(round(qty * unit::DECIMAL(38, 4) * (1 - discount), 4)::DECIMAL(18, 4)) AS line_total
    FROM details LEFT JOIN products USING (id)
), nested AS (
    SELECT order_id, list(struct_pack(name, number, qty, unit, discount, line_total) ORDER BY row_no) AS items
    FROM priced GROUP BY order_id
), heads AS (
    SELECT row_no, tidy(salesorderid) AS order_id, tidy(purchaseordernumber) AS po, tidy(territoryid) AS id,
           [CASE WHEN regexp_full_match(day, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?') AND day NOT LIKE '0000%'
                 THEN TRY_CAST(day[:10] AS DATE)
                 WHEN regexp_full_match(day, '\d\d/\d\d/\d{4}') THEN try_strptime(day, '%m/%d/%Y')::DATE END
            FOR day IN [tidy(orderdate), tidy(duedate), tidy(shipdate)]] AS days,
           [coalesce(as_amount(plain), 0)
            FOR plain IN [replace(tidy(cell), ',', '') FOR cell IN [subtotal, taxamt, freight, totaldue]]] AS sums
    FROM salesorderheader WHERE lower(tidy(onlineorderflag)) = 'false'
)
SELECT row_no, order_id AS salesorderid, po, days[1] AS order_date, days[2] AS due_date, days[3] AS ship_date,
       coalesce(label, '') AS territory, sums[1] AS subtotal, sums[2] AS tax, sums[3] AS freight, sums[4] AS total,
       coalesce(items, []) AS lines
FROM heads LEFT JOIN territories ON area = as_integer(id) LEFT JOIN nested USING (order_id)

WITH headers AS (
    SELECT CASE lower(tidy(onlineorderflag)) WHEN 'true' THEN 'online' WHEN 'false' THEN 'offline' END AS channel,
           row_no, salesorderid
    FROM salesorderheader WHERE channel IS NOT NULL
)
SELECT 'salesorderheader' AS table_name, * FROM headers
UNION
SELECT 'salesorderdetail', channel, d.row_no, salesorderid FROM salesorderdetail d JOIN headers USING (salesorderid)

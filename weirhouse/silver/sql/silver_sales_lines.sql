SELECT l.salesorderdetailid::VARCHAR AS sales_line_id, l.salesorderid, l.salesorderdetailid,
       h.orderdate AS order_date, h.shipdate AS ship_date, h.customerid AS customer_id, l.productid AS product_id,
       p.productnumber AS product_number, p.name AS product_name, l.orderqty AS order_qty, l.unitprice AS unit_price,
       l.unitpricediscount AS unit_price_discount, l.line_total,
       'Online' AS channel, 'csv_online' AS source_type, false AS truncated_flag
FROM silver_order_lines l
JOIN silver_order_headers h ON h.salesorderid = l.salesorderid AND h.onlineorderflag
LEFT JOIN silver_products p ON p.productid = l.productid
UNION ALL
SELECT l.salesorderid || '-' || l.line_no, l.salesorderid, NULL, h.order_date::TIMESTAMP, h.ship_date::TIMESTAMP,
       h.customer_id, p.productid, l.product_number, l.product_name, l.qty, l.unit_price, l.disc_pct, l.line_total,
       'Offline', 'pdf_offline', h.truncated_flag
FROM silver_invoice_lines l
JOIN last_invoices h USING (source_file, source_page)
LEFT JOIN (SELECT * FROM silver_products QUALIFY row_no = min(row_no) OVER (PARTITION BY productnumber)) p
       ON p.productnumber = l.product_number

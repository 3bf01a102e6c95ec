SELECT salesorderid,
       CASE WHEN row_no IS NULL THEN 'header_missing' WHEN onlineorderflag AND pages > 0 THEN 'both_channels'
            WHEN NOT onlineorderflag AND pages IS NULL THEN 'invoice_missing' END AS finding,
       coalesce(pages, 0) AS page_count, coalesce(lines, 0) AS export_lines, coalesce(amount, 0) AS export_value
FROM silver_order_headers
FULL JOIN (SELECT salesorderid, count(*) AS lines, sum(line_total) AS amount FROM silver_order_lines GROUP BY ALL) USING (salesorderid)
FULL JOIN (SELECT salesorderid, count(*) AS pages FROM silver_invoice_headers GROUP BY ALL) USING (salesorderid)
WHERE salesorderid IS NOT NULL AND finding IS NOT NULL

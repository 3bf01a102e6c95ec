SELECT salesorderid, truncated_flag, line_item_count AS parsed_lines, coalesce(listed, 0) AS parsed_value,
       i.subtotal - parsed_value AS unlisted_value, coalesce(lines, 0) AS export_lines,
       export_lines - parsed_lines AS lost_lines, total_due::DECIMAL(38, 4) - totaldue AS total_gap
FROM last_invoices i
LEFT JOIN (SELECT source_file, source_page, sum(line_total) AS listed FROM silver_invoice_lines GROUP BY ALL)
    USING (source_file, source_page)
LEFT JOIN (SELECT salesorderid, count(*) AS lines FROM silver_order_lines GROUP BY ALL) USING (salesorderid)
LEFT JOIN silver_order_headers USING (salesorderid)

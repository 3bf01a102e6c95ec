SELECT * FROM silver_invoice_headers
WHERE salesorderid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY salesorderid ORDER BY source_file DESC, source_page DESC) = 1

SELECT DISTINCT source_file, page_no AS source_page, text,
       TRY_CAST(regexp_extract(text, 'Invoice #:[<space>]*SO(\d+)', 1) AS BIGINT) AS salesorderid
FROM invoice_pages
WHERE regexp_matches(text, 'Invoice #:[<space>]*SO\d')

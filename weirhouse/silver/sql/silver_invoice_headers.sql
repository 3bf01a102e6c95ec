WITH found AS (
    SELECT *,
           nullif(regexp_extract(text, 'Ship via:[<space>]*(.+)', 1), '') AS via,
           nullif(regexp_extract(text, 'Territory:[<space>]*(.+)', 1), '') AS area,
           nullif(regexp_extract(text, 'Salesperson:[<space>]*(.+)', 1), '') AS seller,
           regexp_extract(text, 'Customer #(\d+)[<space>]*\(Acct[<space>]*([^)]+)\)', ['id', 'account']) AS buyer
    FROM distinct_invoice_pages
), counted AS (
    SELECT source_file, source_page, count(*) AS items FROM silver_invoice_lines GROUP BY ALL
)
SELECT source_file, source_page, salesorderid,
       nullif(regexp_extract(text, 'PO #:[<space>]*([^<space>]+)', 1), '') AS po,
       TRY_CAST(regexp_extract(text, 'Order date:[<space>]*(\d{4}-\d\d-\d\d)', 1) AS DATE) AS order_date,
       TRY_CAST(regexp_extract(text, 'Due date:[<space>]*(\d{4}-\d\d-\d\d)', 1) AS DATE) AS due_date,
       TRY_CAST(regexp_extract(text, 'Ship date:[<space>]*(\d{4}-\d\d-\d\d)', 1) AS DATE) AS ship_date,
       stripped(via) AS ship_via, stripped(area) AS territory, stripped(seller) AS salesperson,
       TRY_CAST(replace(regexp_extract(text, 'Subtotal[<space>]+\$([\d,]+\.\d+)', 1), ',', '') AS DECIMAL(18, 4)) AS subtotal,
       TRY_CAST(replace(regexp_extract(text, '\bTax[<space>]+\$([\d,]+\.\d+)', 1), ',', '') AS DECIMAL(18, 4)) AS tax,
       TRY_CAST(replace(regexp_extract(text, 'Freight[<space>]+\$([\d,]+\.\d+)', 1), ',', '') AS DECIMAL(18, 4)) AS freight,
       TRY_CAST(replace(regexp_extract(text, 'Total Due[<space>]+\$([\d,]+\.\d+)', 1), ',', '') AS DECIMAL(18, 4)) AS total_due,
       contains(text, 'additional line items truncated') AS truncated_flag,
       TRY_CAST(buyer.id AS BIGINT) AS customer_id,
       CASE WHEN buyer.id <> '' THEN stripped(buyer.account) END AS customer_account,
       coalesce(items, 0) AS line_item_count
FROM found LEFT JOIN counted USING (source_file, source_page)

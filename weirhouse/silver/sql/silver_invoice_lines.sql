WITH text_lines AS (
    SELECT source_file, source_page, salesorderid, unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1) AS place
    FROM distinct_invoice_pages
), below_heading AS (
    SELECT * FROM text_lines
    QUALIFY place > min(place) FILTER (contains(line, 'Product No.')) OVER (PARTITION BY source_file, source_page)
), above_totals AS (
    SELECT *, regexp_extract(
               stripped(line),
               '^(.+?)[<space>]+([^<space>]+)[<space>]+(\d+)[<space>]+\$([\d,]+\.\d+)[<space>]+(-|\d+%)[<space>]+\$([\d,]+\.\d+)$',
               ['name', 'number', 'qty', 'unit', 'discount', 'total']) AS item
    FROM below_heading
    QUALIFY NOT bool_or(starts_with(line, 'Subtotal')) OVER (PARTITION BY source_file, source_page ORDER BY place)
)
SELECT source_file, source_page, salesorderid,
       row_number() OVER (PARTITION BY source_file, source_page ORDER BY place) AS line_no,
       item.name AS product_name, item.number AS product_number, TRY_CAST(item.qty AS BIGINT) AS qty,
       TRY_CAST(replace(item.unit, ',', '') AS DECIMAL(18, 4)) AS unit_price,
       TRY((if(item.discount = '-', '0', rtrim(item.discount, '%'))::DECIMAL(30, 0) * 0.01)::DECIMAL(18, 4)) AS disc_pct,
       TRY_CAST(replace(item.total, ',', '') AS DECIMAL(18, 4)) AS line_total
FROM above_totals
WHERE item.name <> '' AND NOT contains(line, 'Product No.') AND NOT contains(line, 'additional line items truncated')

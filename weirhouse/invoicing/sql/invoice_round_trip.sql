WITH items AS (
    SELECT row_no, generate_subscripts(lines, 1) AS line_no, unnest(lines, recursive := true) FROM invoice_assemble
), readable AS (
    SELECT row_no, count(*) AS items, sum(round(line_total::DECIMAL(38, 4), 2)) AS amount
    FROM items
    WHERE line_no <= 30 AND regexp_matches(name || ' ' || number, '[^<space>][<space>]+[^<space>]')
      AND qty >= 0 AND round(unit, 2) >= 0 AND discount >= -0.005 AND round(line_total, 2) >= 0
    GROUP BY row_no
), printed AS (
    SELECT i.*, tidy(h.customerid) AS buyer, tidy(h.accountnumber) AS account,
           regexp_full_match(buyer, '\d+') AND account <> '' AS is_known,
           [TRY_CAST(if(round(amount, 2) >= 0, round(amount, 2), NULL) AS DECIMAL(18, 4))
            FOR amount IN [i.subtotal, i.tax, i.freight, i.total]::DECIMAL(38, 4)[]] AS sums
    FROM invoice_assemble i JOIN salesorderheader h USING (row_no)
    WHERE regexp_matches(i.salesorderid, '^\d')
), parsed AS (
    SELECT row_no, TRY_CAST(regexp_extract(salesorderid, '\d+') AS BIGINT) AS salesorderid,
           nullif(regexp_extract(po, '[^<space>]+'), '') AS po, order_date, due_date, ship_date,
           nullif(territory, '') AS territory, if(is_known, TRY_CAST(buyer AS BIGINT), NULL) AS customer_id,
           if(is_known, account, NULL) AS customer_account,
           sums[1] AS subtotal, sums[2] AS tax, sums[3] AS freight, sums[4] AS total_due,
           len(lines) > 30 AS truncated_flag, coalesce(items, 0) AS line_item_count, coalesce(amount, 0) AS items_total
    FROM printed LEFT JOIN readable USING (row_no)
)
SELECT row_no, parsed.* EXCLUDE (row_no) FROM invoice_assemble LEFT JOIN parsed USING (row_no)

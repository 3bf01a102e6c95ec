WITH items AS (
    SELECT row_no, generate_subscripts(lines, 1) AS line_no, unnest(lines, recursive := true) FROM invoice_assemble
), shown AS (
    SELECT *,
           ['$' || if(cents < 0, '-', '') || format('{:,}.{:02d}', abs(cents) // 100, abs(cents) % 100)
            FOR cents IN [round(unit::DECIMAL(38, 4) * 100)::BIGINT, round(line_total::DECIMAL(38, 4) * 100)::BIGINT]] AS money,
           round_even((discount::DECIMAL(38, 4) * 100)::DOUBLE, 0)::BIGINT AS percent
    FROM items WHERE line_no <= 31
)
SELECT row_no, line_no,
       if(line_no = 31, '... additional line items truncated ...',
          concat_ws(' ', if(length(name) > 38, name[:37] || chr(8230), name), number, qty, money[1],
                    if(discount = 0, '-', percent || '%'), coalesce(money[2], ''))) AS printed
FROM shown

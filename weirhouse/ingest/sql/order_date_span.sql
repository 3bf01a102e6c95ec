SELECT coalesce(min(day), DATE '2026-06-01') AS start_date, coalesce(max(day), DATE '2026-06-19') AS end_date,
       max(day) - min(day) + 1 AS n_days
FROM (SELECT (as_time(orderdate))::DATE AS day FROM salesorderheader)

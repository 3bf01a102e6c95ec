SELECT table_name, column_name, count(*) AS row_count, count(*) - count(raw_value) AS null_count,
       max(length(raw_value)) AS max_length, count(DISTINCT raw_value) AS distinct_values
FROM raw_cells GROUP BY ALL

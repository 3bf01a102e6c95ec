SELECT fact_table, column_name, count(*) AS row_count, count(*) FILTER (member_key = -1) AS unknown_rows,
       unknown_rows / row_count AS unknown_share
FROM fact_references GROUP BY fact_table, column_name

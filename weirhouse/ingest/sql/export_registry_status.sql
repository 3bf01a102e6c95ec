SELECT table_name, source_schema, count(path) AS export_count, max(path) AS latest_path, arg_max(row_count, path) AS row_count
FROM registered_tables LEFT JOIN registered_exports USING (table_name, source_schema)
GROUP BY ALL

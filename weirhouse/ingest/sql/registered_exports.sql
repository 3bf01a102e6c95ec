SELECT table_name, source_schema, path,
       len(list_filter(regexp_extract_all(hex(content), '..')[:-2], lambda byte: byte = '0A')) AS row_count
FROM source_files JOIN registered_tables ON table_name = split_part(path, '/', 2)
WHERE regexp_full_match(path, 'exports/' || table_name || '/' || table_name || '_[^/]*\.csv')

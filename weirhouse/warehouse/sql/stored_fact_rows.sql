SELECT *, if(fact_table = 'fact_inventory' OR date_key <= 20241231, 1, 2)::BIGINT AS batch_id
FROM fact_rows
WHERE natural_key <> '' AND (fact_table = 'fact_inventory' OR date_key <= 20250629)

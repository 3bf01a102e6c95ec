SELECT batch_id::BIGINT AS batch_id, as_of_date, 'full<= ' || as_of_date AS window_label
FROM (VALUES (1, DATE '2024-12-31'), (2, DATE '2025-06-29'), (3, DATE '2025-06-29')) batches (batch_id, as_of_date)

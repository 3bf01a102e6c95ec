WITH counts AS (
    SELECT *, strftime(modifieddate, '%Y%m%d')::BIGINT AS date_key, productid || '_' || locationid || '_' || date_key AS inv_bk
    FROM typed_stock_counts
)
SELECT inv_bk, if(date_key <= 20241231, 1, 2)::BIGINT AS batch_id, date_key, coalesce(product_key, -1) AS product_key,
       coalesce(location_key, -1) AS location_key, quantity AS quantity_on_hand
FROM counts
LEFT JOIN dim_product ON product_id = productid
LEFT JOIN dim_location ON location_id = locationid
WHERE inv_bk IS NOT NULL AND date_key <= 20250629
QUALIFY row_no = min(row_no) OVER (PARTITION BY inv_bk)

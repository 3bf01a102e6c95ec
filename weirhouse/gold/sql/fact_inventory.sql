SELECT coalesce(productid::VARCHAR, '<NA>') || '_' || coalesce(locationid::VARCHAR, '<NA>') AS inv_bk,
       coalesce(strftime(modifieddate, '%Y%m%d')::BIGINT, -1) AS date_key, coalesce(product_key, -1) AS product_key,
       coalesce(location_key, -1) AS location_key, quantity AS quantity_on_hand
FROM silver_inventory
LEFT JOIN dim_product ON product_id = productid
LEFT JOIN dim_location ON location_id = locationid

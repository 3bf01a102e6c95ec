SELECT location_key, location_name, stock AS quantity_on_hand, stock_rows, stock / nullif(sum(stock) OVER (), 0) AS stock_share
FROM (SELECT location_key, coalesce(sum(quantity_on_hand), 0)::BIGINT AS stock, count(*) AS stock_rows
      FROM fact_inventory GROUP BY ALL)
JOIN dim_location USING (location_key)

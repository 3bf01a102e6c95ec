SELECT channel_name, year, list(order_value ORDER BY order_value) AS order_values
FROM (SELECT if(channel_key = 1, 'Online', 'Offline') AS channel_name, date_key // 10000 AS year, sum(line_total) AS order_value
      FROM fact_sales WHERE sales_order_id IS NOT NULL GROUP BY channel_key, year, sales_order_id)
WHERE order_value IS NOT NULL GROUP BY ALL

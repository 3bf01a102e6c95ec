SELECT if(channel_key = 1, 'Online', 'Offline') AS channel_name, coalesce(sum(line_total), 0) AS revenue,
       coalesce(sum(order_qty), 0)::BIGINT AS units, count(*) AS lines, count(DISTINCT sales_order_id) AS orders,
       revenue::DOUBLE / nullif(sum(revenue) OVER (), 0)::DOUBLE AS revenue_share
FROM fact_sales GROUP BY channel_key

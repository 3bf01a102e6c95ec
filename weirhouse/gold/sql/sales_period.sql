SELECT min(order_date)::DATE AS first_day, max(order_date)::DATE AS last_day FROM silver_sales_lines

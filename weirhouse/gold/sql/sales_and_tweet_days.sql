SELECT order_date::DATE AS full_date FROM silver_sales_lines WHERE order_date IS NOT NULL
UNION
SELECT event_date FROM silver_tweets WHERE event_date IS NOT NULL

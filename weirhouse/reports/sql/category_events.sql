SELECT category, strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS full_date, events.*
FROM (SELECT product_key, date_key, line_total, customer_key FROM fact_sales
      UNION ALL BY NAME SELECT product_key, date_key, sentiment_score, author_key FROM fact_sentiment) events
JOIN dim_product USING (product_key)

SELECT category, product_key = -1 AS is_unknown, sum(sentiment_score) AS score, count(*) AS tweets
FROM fact_sentiment JOIN dim_product USING (product_key) GROUP BY ALL

SELECT category, revenue, (sign(score) * ((2000 * abs(score) + n) // (2 * n)) * 0.001)::DECIMAL(4, 3) AS avg_sentiment,
       n AS tweets
FROM (SELECT category, sum(line_total) AS revenue FROM fact_sales JOIN dim_product USING (product_key) GROUP BY ALL)
JOIN (SELECT category, sum(score)::BIGINT AS score, sum(tweets)::BIGINT AS n FROM category_sentiment GROUP BY ALL) USING (category)

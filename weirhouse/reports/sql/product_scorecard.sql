SELECT product_key, product_name, category, coalesce(s.revenue, 0) AS revenue, coalesce(s.units, 0)::BIGINT AS units,
       coalesce(t.n, 0) AS tweets, coalesce(t.negative, 0) AS negative_tweets, avg_sentiment,
       coalesce(i.stock, 0)::BIGINT AS on_hand
FROM dim_product
LEFT JOIN (SELECT product_key, sum(line_total) AS revenue, sum(order_qty) AS units FROM fact_sales GROUP BY ALL) s USING (product_key)
LEFT JOIN (SELECT product_key, count(*) AS n, count(*) FILTER (sentiment_key = 3) AS negative, avg(sentiment_score) AS avg_sentiment
           FROM fact_sentiment GROUP BY ALL) t USING (product_key)
LEFT JOIN (SELECT product_key, sum(quantity_on_hand) AS stock FROM fact_inventory GROUP BY ALL) i USING (product_key)

WITH names AS (
    SELECT lower(tidy(product_name)) AS name, min(product_key) AS product_key
    FROM dim_product WHERE product_key <> -1 AND name <> '' GROUP BY ALL
)
SELECT tweet_id, coalesce(strftime(event_date, '%Y%m%d')::BIGINT, -1) AS date_key,
       coalesce(product_key, -1) AS product_key, codes.member_key AS aspect_key,
       (CASE sentiment WHEN 'positive' THEN 1 WHEN 'negative' THEN 3 ELSE 2 END)::BIGINT AS sentiment_key,
       author_key, context_key, followers_count, favorite_count, retweet_count, engagement_total, sentiment_score,
       1::BIGINT AS tweet_count, event_date
FROM silver_tweets t
LEFT JOIN names ON names.name = lower(tidy(t.product_name))
JOIN dim_code_tables codes ON codes.dimension = 'dim_aspect' AND codes.member = t.aspect_en
JOIN dim_author a ON a.screen_name = coalesce(t.screen_name, 'Unknown')
JOIN dim_tweet_context c ON c.lang = coalesce(t.lang, 'Unknown') AND c.source_app = coalesce(t.source, 'Unknown')

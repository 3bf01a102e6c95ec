SELECT coalesce(id_str, '') AS tweet_id, make_timestamptz(epoch_us(utc_time)) AS created_at, utc_time::DATE AS event_date,
       lang, source, user_info.screen_name AS screen_name, user_info.name AS user_name,
       coalesce(user_info.followers_count, 0) AS followers_count, coalesce(user_info.verified, false) AS verified,
       coalesce(t.favorite_count, 0) AS favorite_count, coalesce(t.retweet_count, 0) AS retweet_count,
       coalesce(t.favorite_count, 0) + coalesce(t.retweet_count, 0) AS engagement_total,
       lower(tidy(meta.sentiment)) AS sentiment,
       (CASE sentiment WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 ELSE 0 END)::BIGINT AS sentiment_score,
       lower(tidy(meta.aspect)) AS aspect,
       CASE aspect WHEN 'kualitas' THEN 'Quality' WHEN 'pengiriman' THEN 'Delivery' WHEN 'harga' THEN 'Price'
                   WHEN 'layanan' THEN 'Service' WHEN 'durabilitas' THEN 'Durability' ELSE 'General' END AS aspect_en,
       meta.product AS product_name, meta.category AS category, meta.subcategory AS subcategory,
       meta.product_bias AS product_bias, coalesce(meta.spike, false) AS is_spike, text, clean_text
FROM first_tweet_records t JOIN tweet_clean_text USING (source_file, record_no)

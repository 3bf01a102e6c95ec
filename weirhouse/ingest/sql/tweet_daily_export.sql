SELECT coalesce(utc_time::DATE::VARCHAR, 'unknown') AS folder_day, count(*) AS records, count(meta) AS with_meta,
       coalesce(sum(length(text)), 0)::BIGINT AS text_chars, coalesce(sum(favorite_count), 0)::BIGINT AS favorites
FROM distinct_tweet_records GROUP BY ALL

SELECT member AS aspect_name, count(tweet_id) AS tweets, count(*) FILTER (sentiment_key = 3) AS negative_tweets,
       coalesce(sum(engagement_total) FILTER (sentiment_key = 3), 0)::BIGINT AS negative_engagement,
       negative_tweets / nullif(count(tweet_id), 0) AS negative_share, rank() OVER (ORDER BY negative_tweets DESC) AS pain_rank
FROM dim_code_tables LEFT JOIN fact_sentiment ON aspect_key = member_key
WHERE dimension = 'dim_aspect' GROUP BY member

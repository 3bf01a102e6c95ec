WITH firsts AS (
    SELECT user_info.screen_name AS screen_name, coalesce(user_info.verified, false) AS verified
    FROM first_tweet_records
    WHERE screen_name <> 'Unknown'
    QUALIFY row_number() OVER (PARTITION BY screen_name ORDER BY source_file, record_no) = 1
)
SELECT row_number() OVER (ORDER BY screen_name) AS author_key, screen_name, verified FROM firsts
UNION ALL
SELECT -1, 'Unknown', false

SELECT * FROM distinct_tweet_records
QUALIFY row_number() OVER (PARTITION BY coalesce(id_str, '') ORDER BY source_file, record_no) = 1

SELECT source_file, record_no,
       (coalesce(text, ''))
           .regexp_replace('https?://[^<space>]+', '', 'g')
           .regexp_replace('@[\p{L}\p{N}_]+', '', 'g')
           .regexp_replace('[\x{1F300}-\x{1FAFF}\x{2600}-\x{27BF}\x{1F1E6}-\x{1F1FF}\x{2190}-\x{21FF}\x{2300}-\x{23FF}\x{FE00}-\x{FE0F}\x{2B00}-\x{2BFF}]', '', 'g')
           .replace('#', '')
           .regexp_replace('[<space>]+', ' ', 'g')
           .trim(' ') AS clean_text
FROM distinct_tweet_records

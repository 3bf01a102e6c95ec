SELECT * REPLACE (if(date_key IN (SELECT strftime(full_date, '%Y%m%d')::BIGINT FROM sales_and_tweet_days), date_key, -1) AS date_key)
FROM fact_inventory stock
WHERE stock.date_key BETWEEN 20210101 AND 20241231

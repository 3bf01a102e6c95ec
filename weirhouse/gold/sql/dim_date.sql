SELECT strftime(full_date, '%Y%m%d')::BIGINT AS date_key, full_date, day(full_date) AS day, month(full_date) AS month,
       monthname(full_date) AS month_name, quarter(full_date) AS quarter, year(full_date) AS year
FROM (SELECT full_date FROM sales_and_tweet_days UNION SELECT modifieddate::DATE FROM silver_inventory)
WHERE full_date IS NOT NULL
UNION ALL
SELECT -1, NULL, -1, -1, 'Unknown', -1, -1

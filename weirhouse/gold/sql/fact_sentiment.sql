SELECT t.* EXCLUDE (event_date) FROM keyed_tweets t JOIN sales_period ON event_date BETWEEN first_day AND last_day

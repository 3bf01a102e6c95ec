WITH daily AS (
    SELECT subcategory, event_date, count(*) AS tweets, count(*) FILTER (sentiment_score = -1) AS negative_tweets
    FROM keyed_tweets JOIN dim_product USING (product_key)
    WHERE product_key <> -1 AND event_date IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT *, (SELECT coalesce(sum(e.negative_tweets), 0)::BIGINT FROM daily e
               WHERE e.subcategory = d.subcategory AND e.event_date BETWEEN d.event_date - 30 AND d.event_date - 1) AS prior_negative
    FROM daily d
)
SELECT *, negative_tweets >= 5 AND 2 * negative_tweets > tweets AND 10 * negative_tweets >= prior_negative AS spike
FROM compared

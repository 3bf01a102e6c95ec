WITH daily AS (
    SELECT category, full_date, coalesce(sum(line_total), 0) AS revenue, count(sentiment_score) AS tweets,
           sum(sentiment_score) AS score
    FROM category_events GROUP BY ALL
)
SELECT d.category, d.full_date, d.revenue, d.tweets, sum(e.revenue) FILTER (e.full_date > d.full_date - 7) AS revenue_7d,
       sum(e.revenue) AS revenue_30d, sum(e.score) / nullif(sum(e.tweets), 0) AS sentiment_30d
FROM daily d JOIN daily e ON e.category = d.category AND e.full_date BETWEEN d.full_date - 29 AND d.full_date
GROUP BY d.category, d.full_date, d.revenue, d.tweets

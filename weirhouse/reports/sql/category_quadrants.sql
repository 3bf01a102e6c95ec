WITH measures AS (
    SELECT category, revenue,
           (sign(score) * ((2000 * abs(score) + tweets) // (2 * tweets))::BIGINT * 0.001)::DECIMAL(4, 3) AS avg_sentiment
    FROM (SELECT category, sum(line_total) AS revenue FROM fact_sales JOIN dim_product USING (product_key)
          WHERE product_key <> -1 GROUP BY ALL)
    FULL JOIN (SELECT * FROM category_sentiment WHERE NOT is_unknown) USING (category)
), medians AS (
    SELECT median(revenue::DECIMAL(38, 5)) AS mid_revenue, median(avg_sentiment::DECIMAL(9, 5)) AS mid_sentiment
    FROM measures WHERE revenue IS NOT NULL AND avg_sentiment IS NOT NULL
)
SELECT measures.*,
       CASE WHEN revenue >= mid_revenue AND avg_sentiment >= mid_sentiment THEN 'champion'
            WHEN revenue >= mid_revenue AND avg_sentiment < mid_sentiment THEN 'at_risk'
            WHEN revenue < mid_revenue AND avg_sentiment >= mid_sentiment THEN 'niche'
            WHEN revenue < mid_revenue AND avg_sentiment < mid_sentiment THEN 'weak' END AS quadrant
FROM measures, medians

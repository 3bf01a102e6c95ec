WITH stored AS (
    SELECT category, batch_id AS stored_by, if(fact_table = 'fact_sales', measure, NULL) AS revenue,
           if(fact_table = 'fact_sentiment', 1, NULL) AS tweet
    FROM stored_fact_rows JOIN dim_product USING (product_key) WHERE fact_table <> 'fact_inventory'
)
SELECT batch_id, category, coalesce(sum(revenue) FILTER (stored_by = batch_id), 0) AS revenue_added,
       count(tweet) FILTER (stored_by = batch_id) AS tweets_added,
       coalesce(sum(revenue) FILTER (stored_by <= batch_id), 0) AS revenue_to_date,
       count(tweet) FILTER (stored_by <= batch_id) AS tweets_to_date,
       revenue_added::DOUBLE / nullif(revenue_to_date - revenue_added, 0)::DOUBLE AS revenue_growth
FROM closing_batches, stored GROUP BY batch_id, category

"""Revenue and sentiment trends per category, by day and by warehouse batch.

Window functions run on data already aggregated by category and day or batch, never on fact rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    map_from_entries,
    struct,
    try_element_at,
    unix_date,
    zeroifnull,
)

from weirhouse.functions.dates import date_from_key
from weirhouse.functions.money import (
    TOTAL_TYPE,
    safe_divide,
    sum_counts_or_zero,
    sum_amounts_or_zero,
)
from weirhouse.reports.cross_fact import with_category
from weirhouse.sources.tables import Tables, union_by_name


def _aggregate_activity(tables: Tables, period_column: str) -> DataFrame:
    """Aggregate ``revenue``, ``tweets`` and ``score_sum`` by category and ``period_column``, defaulting to 0."""
    sales = tables["fact_sales"].select("product_key", period_column, "line_total")
    tweets = tables["fact_sentiment"].select(
        "product_key", period_column, "tweet_count", "sentiment_score"
    )
    return (
        with_category(union_by_name([sales, tweets]), tables["dim_product"])
        .groupBy("category", period_column)
        .agg(
            sum_amounts_or_zero("line_total").alias("revenue"),
            sum_counts_or_zero("tweet_count").alias("tweets"),
            sum_counts_or_zero("sentiment_score").alias("score_sum"),
        )
    )


def daily_revenue_and_sentiment(tables: Tables) -> DataFrame:
    """Return each category's active days with rolling revenue (7 and 30 calendar days) and 30-day sentiment."""
    day_window = Window.partitionBy("category").orderBy("day_number")

    def rolling_sum(measure: str, days: int) -> Column:
        return F.sum(measure).over(day_window.rangeBetween(1 - days, 0))

    daily = _aggregate_activity(tables, "date_key").withColumn(
        "full_date", date_from_key(col("date_key"))
    )
    return daily.withColumn("day_number", unix_date("full_date")).select(
        "category",
        "full_date",
        "revenue",
        "tweets",
        rolling_sum("revenue", 7).alias("revenue_7d"),
        rolling_sum("revenue", 30).alias("revenue_30d"),
        safe_divide(rolling_sum("score_sum", 30), rolling_sum("tweets", 30)).alias(
            "sentiment_30d"
        ),
    )


def batch_growth_by_category(warehouse: Tables) -> DataFrame:
    """Return per-batch increments and running totals by category; batches with no activity have zero increments."""
    increments = _aggregate_activity(warehouse, "batch_id")
    batch_ids = warehouse["dim_batch"].select(collect_list("batch_id")).scalar()
    metrics_by_batch = map_from_entries(
        collect_list(struct("batch_id", struct("revenue", "tweets")))
    )
    categories = (
        increments.groupBy("category")
        .agg(metrics_by_batch.alias("added"))
        .withColumn("batch_ids", batch_ids)
    )
    category_batches = categories.select(
        "category", "added", explode("batch_ids").alias("batch_id")
    )
    batch_metrics = try_element_at("added", "batch_id")
    zero_filled = category_batches.select(
        "batch_id",
        "category",
        zeroifnull(batch_metrics["revenue"]).cast(TOTAL_TYPE).alias("revenue_added"),
        zeroifnull(batch_metrics["tweets"]).alias("tweets_added"),
    )
    cumulative_window = Window.partitionBy("category").orderBy("batch_id")
    prior_revenue = F.sum("revenue_added").over(
        cumulative_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return zero_filled.withColumns(
        {
            "revenue_to_date": F.sum("revenue_added").over(cumulative_window),
            "tweets_to_date": F.sum("tweets_added").over(cumulative_window),
            "revenue_growth": safe_divide(col("revenue_added"), prior_revenue),
        }
    )

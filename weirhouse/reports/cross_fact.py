"""Drill-across reports that combine multiple fact tables.

Fact tables are never joined at row level, since the fan-out would count each sale once per tweet about
its product. Each is aggregated to the common grain first, then the results are unioned and summed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    cume_dist,
    desc,
    explode,
    format_string,
    lit,
    nullif,
    when,
)

from weirhouse.functions.dates import year_from_key
from weirhouse.functions.money import (
    mean_score,
    safe_divide,
    sum_counts_or_zero,
    total,
    sum_amounts_or_zero,
)
from weirhouse.functions.sketches import distinct_sketch, merged_estimate
from weirhouse.model.schema import UNKNOWN_KEY
from weirhouse.operators.joins import lookup_join
from weirhouse.reports.revenue import sales_per_product
from weirhouse.reports.sentiment import tweets_per_product
from weirhouse.reports.stock import stock_per_product
from weirhouse.sources.tables import Tables, union_by_name


def with_category(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product category with an inner join on ``product_key``."""
    return lookup_join(
        df, products.select("product_key", "category"), "product_key", how="inner"
    )


def _aggregate_by_category(tables: Tables, products: DataFrame) -> DataFrame:
    product_metrics = with_category(
        union_by_name([sales_per_product(tables), tweets_per_product(tables)]), products
    )
    return product_metrics.groupBy("category").agg(
        total("revenue").alias("revenue"),
        mean_score(F.sum("score_sum"), F.sum("tweets")).alias("avg_sentiment"),
        F.sum("tweets").alias("tweets"),
        F.sum("lines").alias("lines"),
    )


def revenue_vs_sentiment(tables: Tables) -> DataFrame:
    """Return revenue, mean sentiment and tweet count for categories with sales and tweets, highest revenue first."""
    categories = _aggregate_by_category(tables, tables["dim_product"])
    return (
        categories.dropna(subset=["lines", "tweets"])
        .drop("lines")
        .orderBy(desc("revenue"))
    )


def category_quadrants(tables: Tables) -> DataFrame:
    """Classify categories as champion, at risk, niche or weak by comparing revenue and sentiment to their medians.

    Only categories with both measures are compared; the others get a null quadrant.
    """
    is_comparable = col("revenue").isNotNull() & col("avg_sentiment").isNotNull()

    def is_at_least_median(measure: str) -> Column:
        """Check whether ``measure`` is at least the median, which is equivalent to ``cume_dist() > 0.5``."""
        return cume_dist().over(Window.partitionBy("comparable").orderBy(measure)) > 0.5

    high_revenue = is_at_least_median("revenue")
    high_sentiment = is_at_least_median("avg_sentiment")
    quadrant = (
        when(high_revenue & high_sentiment, "champion")
        .when(high_revenue, "at_risk")
        .when(high_sentiment, "niche")
        .otherwise("weak")
    )
    known_products = tables["dim_product"].where(col("product_key") != UNKNOWN_KEY)
    return (
        _aggregate_by_category(tables, known_products)
        .withColumn("comparable", is_comparable)
        .select(
            "category",
            "revenue",
            "avg_sentiment",
            when(col("comparable"), quadrant).alias("quadrant"),
        )
    )


def product_scorecard(tables: Tables) -> DataFrame:
    """Return revenue, sentiment and stock for every product, including products with no fact rows."""
    product_columns = ["product_key", "product_name", "category"]
    product_metrics = union_by_name(
        [
            sales_per_product(tables),
            tweets_per_product(tables),
            stock_per_product(tables),
        ]
    )
    return (
        tables["dim_product"]
        .select(*product_columns)
        .join(product_metrics, "product_key", "left")
        .groupBy(*product_columns)
        .agg(
            sum_amounts_or_zero("revenue").alias("revenue"),
            sum_counts_or_zero("units").alias("units"),
            sum_counts_or_zero("tweets").alias("tweets"),
            sum_counts_or_zero("negative_tweets").alias("negative_tweets"),
            safe_divide(F.sum("score_sum"), F.sum("tweets")).alias("avg_sentiment"),
            sum_counts_or_zero("on_hand").alias("on_hand"),
        )
    )


def category_reach(tables: Tables) -> DataFrame:
    """Estimate distinct buyers and tweet authors per category, by year and overall (period 'all').

    Sketches are built once per fact table, category and year; the overall estimate merges the yearly sketches.
    """

    def build_yearly_sketches(
        fact_table: str, key_column: str, count_alias: str, sketch_alias: str
    ) -> DataFrame:
        year = year_from_key(col("date_key")).alias("year")
        known_key = nullif(key_column, lit(UNKNOWN_KEY))
        by_year = with_category(tables[fact_table], tables["dim_product"]).groupBy(
            "category", year
        )
        return by_year.agg(
            count("*").alias(count_alias),
            distinct_sketch(known_key).alias(sketch_alias),
        )

    yearly_sketches = union_by_name(
        [
            build_yearly_sketches(
                "fact_sales", "customer_key", "sales_lines", "buyers"
            ),
            build_yearly_sketches("fact_sentiment", "author_key", "tweets", "authors"),
        ]
    )
    periods = array(format_string("%04d", "year"), lit("all"))
    return (
        yearly_sketches.withColumn("period", explode(periods))
        .groupBy("category", "period")
        .agg(
            sum_counts_or_zero("sales_lines").alias("sales_lines"),
            sum_counts_or_zero("tweets").alias("tweets"),
            merged_estimate("buyers").alias("approx_buyers"),
            merged_estimate("authors").alias("approx_authors"),
        )
    )

"""Entry points for running reports on a directory of raw tables. Each builds only the gold tables it needs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from weirhouse.gold.view import derive_gold, build_gold_tables
from weirhouse.gold.window import ALL_DAYS
from weirhouse.operators.dedupe import first_in_place
from weirhouse.reports import cross_fact, stock, trends
from weirhouse.silver.view import silver_tables
from weirhouse.sources.tables import Tables


def _sales_and_tweets(
    spark: SparkSession,
    data_dir: str,
    *extra_tables: str,
    sales_columns: Sequence[str] = ("line_total", "order_qty")
) -> Tables:
    """Build the sales and sentiment facts with date and product keys.

    Sales also determine the date range for tweets, so they are computed once and reused.
    """
    table_names = ("fact_sales", "fact_sentiment", "dim_product", *extra_tables)
    return build_gold_tables(
        spark,
        data_dir,
        *table_names,
        sales_columns=["order_date", "product_id", *sales_columns]
    )


def revenue_vs_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, mean tweet sentiment and tweet count per product category."""
    return cross_fact.revenue_vs_sentiment(_sales_and_tweets(spark, data_dir))


def category_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify categories as champion, at risk, niche or weak."""
    return cross_fact.category_quadrants(_sales_and_tweets(spark, data_dir))


def product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, sentiment and stock for every product."""
    return cross_fact.product_scorecard(
        _sales_and_tweets(spark, data_dir, "fact_inventory")
    )


def category_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers and tweet authors per category, by year and overall."""
    gold = _sales_and_tweets(
        spark, data_dir, "dim_customer", "dim_author", sales_columns=["customer_id"]
    )
    return cross_fact.category_reach(gold)


def daily_revenue_and_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and sentiment per category and day, with rolling metrics."""
    return trends.daily_revenue_and_sentiment(_sales_and_tweets(spark, data_dir))


def stock_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock on hand per location."""
    return stock.stock_by_location(
        build_gold_tables(spark, data_dir, "fact_inventory", "dim_location")
    )


def inventory_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cost of goods sold divided by mean stock on hand, per category."""
    gold = build_gold_tables(
        spark,
        data_dir,
        "fact_sales",
        "fact_inventory",
        "dim_product",
        keep_first=first_in_place,
    )
    return stock.inventory_turnover(gold)

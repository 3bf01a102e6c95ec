"""Gold queries and jobs that run on a directory of raw tables. Jobs write to a scratch lake."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from weirhouse.functions.money import sum_counts_or_zero, sum_amounts_or_zero
from weirhouse.gold.dimensions import CODE_DIMENSIONS
from weirhouse.gold.view import (
    FACT_SOURCES,
    derive_gold,
    build_gold_tables,
    resolve_window,
    materialize_shared_silver,
)
from weirhouse.gold.window import PRESETS, SalesPeriod, WindowRequest
from weirhouse.model.schema import CONTROL_MEASURES, DIMENSIONS, FACTS
from weirhouse.operators.profile import profile_tables
from weirhouse.session import map_concurrently
from weirhouse.silver.sales import SALES_OUTLINE_TABLE
from weirhouse.silver.view import silver_tables, silver_view
from weirhouse.sources.lake import scratch_lake
from weirhouse.sources.raw import raw_tables
from weirhouse.sources.scratch import stage
from weirhouse.sources.tables import DerivedTables, union_by_name

YEAR_END = date(2024, 12, 31)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension shared by the sales, sentiment and inventory facts."""
    return build_gold_tables(spark, data_dir, "dim_date")["dim_date"]


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension with category and subcategory, assigning surrogate keys in ID order."""
    return build_gold_tables(spark, data_dir, "dim_product")["dim_product"]


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension with customer type, assigning surrogate keys in ID order."""
    return build_gold_tables(spark, data_dir, "dim_customer")["dim_customer"]


def dim_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales territory dimension, assigning surrogate keys in ID order."""
    return build_gold_tables(spark, data_dir, "dim_territory")["dim_territory"]


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inventory location dimension, assigning surrogate keys in ID order."""
    return build_gold_tables(spark, data_dir, "dim_location")["dim_location"]


def dim_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tweet author dimension, assigning surrogate keys in name order."""
    return build_gold_tables(spark, data_dir, "dim_author")["dim_author"]


def dim_tweet_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tweet context dimension from the distinct (language, posting app) pairs."""
    return build_gold_tables(spark, data_dir, "dim_tweet_context")["dim_tweet_context"]


def dim_code_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the members of the channel, source, aspect and sentiment dimensions."""

    def to_common_schema(name: str, dim_df: DataFrame) -> DataFrame:
        columns = ["member_key", "member", "score"][: len(dim_df.columns)]
        return dim_df.toDF(*columns).select(lit(name).alias("dimension"), *columns)

    return union_by_name(
        to_common_schema(name, dim_df)
        for name, dim_df in build_gold_tables(spark, data_dir, *CODE_DIMENSIONS).items()
    )


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact: one row per sales line that has an order date, with six dimension keys."""
    dimensions = ("dim_customer", "dim_territory", "dim_product", "dim_source")
    return build_gold_tables(spark, data_dir, "fact_sales", *dimensions)["fact_sales"]


def fact_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sentiment fact: tweets within the sales period, with six dimension keys."""
    dimensions = ("dim_product", "dim_author", "dim_tweet_context")
    return build_gold_tables(spark, data_dir, "fact_sentiment", *dimensions)[
        "fact_sentiment"
    ]


def fact_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inventory fact: stock levels by product and location."""
    return build_gold_tables(
        spark, data_dir, "fact_inventory", "dim_product", "dim_location"
    )["fact_inventory"]


def batch_windows(
    spark: SparkSession,
    data_dir: str,
    as_of: date = YEAR_END,
    custom_start: date = date(2024, 1, 1),
) -> DataFrame:
    """Return the bounds and per-fact row counts of each window preset, with and without an as-of date."""
    silver = silver_view(raw_tables(spark, data_dir), every_sale=False)

    def select_fact_dates(fact: str) -> DataFrame:
        source = FACT_SOURCES[fact]
        df = (
            silver[SALES_OUTLINE_TABLE]
            if fact == "fact_sales"
            else silver[source.table].withColumn("lines", lit(1))
        )
        return df.select(
            lit(fact).alias("fact"), col(source.day).cast("date").alias("day"), "lines"
        )

    daily_counts = (
        union_by_name(map(select_fact_dates, FACT_SOURCES))
        .groupBy("fact", "day")
        .agg(F.sum("lines").alias("count"))
    )
    sales_date = when(col("fact") == "fact_sales", col("day"))
    staged_counts, sales_bounds = stage(
        daily_counts, first=F.min(sales_date), last=F.max(sales_date)
    )
    period = SalesPeriod(sales_bounds["first"], sales_bounds["last"])
    fact_by_column = {
        "sales_rows": "fact_sales",
        "tweet_rows": "fact_sentiment",
        "inventory_rows": "fact_inventory",
    }
    count_exprs = {fact: when(col("fact") == fact, col("count")) for fact in FACTS}

    def summarize_window(request: WindowRequest) -> Column:
        window = request.resolve(lambda: period)
        dates = {
            "anchor": request.as_of or period.last,
            "start_date": window.start,
            "end_date": window.end,
        }
        in_window = window.admits("day")
        return struct(
            lit(request.preset).alias("preset"),
            lit(request.as_of is not None).alias("as_of_given"),
            *[lit(day).cast("date").alias(name) for name, day in dates.items()],
            lit(window.label).alias("label"),
            *[
                sum_counts_or_zero(
                    count_exprs[fact]
                    if window.keeps_whole(fact)
                    else when(in_window, count_exprs[fact])
                ).alias(name)
                for name, fact in fact_by_column.items()
            ],
        )

    requests = [
        WindowRequest(preset, anchor, custom_start if preset == "custom" else None)
        for preset in PRESETS
        for anchor in (None, as_of)
    ]
    return staged_counts.agg(
        array(*map(summarize_window, requests)).alias("windows")
    ).select(inline("windows"))

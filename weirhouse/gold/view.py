"""Build any subset of the gold tables from silver or directly from raw input."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from weirhouse.gold import facts
from weirhouse.gold.dimensions import build_dimension
from weirhouse.gold.window import BatchWindow, WindowRequest, get_sales_period
from weirhouse.model.schema import DIMENSIONS
from weirhouse.operators.dedupe import KeepFirst, first_per_key
from weirhouse.session import map_concurrently
from weirhouse.silver.sales import sales_outline
from weirhouse.silver.tweets import RECORD_KEY
from weirhouse.silver.view import ORDER_DAY, apply_storage_layout, silver_view
from weirhouse.sources.raw import raw_tables
from weirhouse.sources.scratch import stage
from weirhouse.sources.tables import DerivedTables, Tables


class FactSource(NamedTuple):
    """A fact's silver source table, date column and builder function."""

    table: str
    day: str
    build: Callable[[DataFrame, Tables], DataFrame]


FACT_SOURCES = {
    "fact_sales": FactSource("sales", "order_date", facts.fact_sales),
    "fact_inventory": FactSource(
        "productinventory", "modifieddate", facts.fact_inventory
    ),
    "fact_sentiment": FactSource("sentiment", "event_date", facts.fact_sentiment),
}

# For each expensive silver table, the gold tables that depend on it and the columns they read.
_DOWNSTREAM_TABLES = {
    "sales": {"dim_date", "dim_source", "fact_sales", "fact_sentiment"},
    "sentiment": {"dim_date", "dim_author", "dim_tweet_context", "fact_sentiment"},
}
_SALES_COLUMNS = (
    "sales_line_id",
    "salesorderid",
    "order_date",
    "customer_id",
    "product_id",
    "order_qty",
    "unit_price",
    "unit_price_discount",
    "line_total",
    "channel",
    "source_type",
)
_TWEET_COLUMNS = (
    "tweet_id",
    "event_date",
    "lang",
    "source",
    "screen_name",
    "verified",
    "followers_count",
    "favorite_count",
    "retweet_count",
    "engagement_total",
    "sentiment",
    "sentiment_score",
    "aspect_en",
    "product_name",
    *RECORD_KEY,
)


def resolve_window(request: WindowRequest, silver: Tables) -> BatchWindow:
    """Resolve a window request against the silver sales period."""
    return request.resolve(lambda: get_sales_period(sales_outline(silver)))


def filter_to_window(
    fact: str, silver: Tables, window: BatchWindow | None
) -> DataFrame:
    """Filter a fact's silver source to ``window``. None means the full sales period."""
    source = FACT_SOURCES[fact]
    df = silver[source.table]
    if window is None and fact != "fact_sentiment":
        return df.dropna(subset=source.day) if fact == "fact_sales" else df
    window = window or resolve_window(WindowRequest(), silver)
    date_column = ORDER_DAY if ORDER_DAY in df.columns else source.day
    return df if window.keeps_whole(fact) else df.where(window.admits(date_column))


def derive_gold(
    silver: Tables, table_names: Sequence[str], window: BatchWindow | None = None
) -> dict[str, DataFrame]:
    """Build the requested gold tables. Facts look up keys only in the requested dimensions.

    Facts need no ``dim_date`` lookup: a date dimension built from the same silver data covers every fact date.
    """
    lookup_names = [
        name for name in table_names if name in DIMENSIONS and name != "dim_date"
    ]
    dimensions = DerivedTables(lookup_names, lambda name: build_dimension(name, silver))

    def build_table(name: str) -> DataFrame:
        if name in FACT_SOURCES:
            return FACT_SOURCES[name].build(
                filter_to_window(name, silver, window), dimensions
            )
        return dimensions[name] if name in dimensions else build_dimension(name, silver)

    return map_concurrently(build_table, table_names)


def materialize_shared_silver(
    table_names: Sequence[str],
    silver: Tables,
    sales_columns: Sequence[str] = _SALES_COLUMNS,
    use_storage_layout: bool = False,
    options: Mapping[str, str] | None = None,
) -> Tables:
    """Return a silver view that materializes tables shared by the requested gold tables to avoid recomputation.

    Spark cannot prune columns across a materialization, so callers can narrow ``sales_columns``. Set
    ``use_storage_layout`` to apply silver's storage layout for date window reads. ``options`` are Parquet options.
    """
    columns = {"sales": sales_columns, "sentiment": _TWEET_COLUMNS}

    def materialize_if_shared(name: str) -> DataFrame:
        if len(_DOWNSTREAM_TABLES.get(name, set()).intersection(table_names)) > 1:
            df = silver[name].select(*columns[name])
            return stage(
                apply_storage_layout(name, df) if use_storage_layout else df, options
            ).table
        return silver[name]

    return DerivedTables(silver, materialize_if_shared)


def build_gold_tables(
    spark: SparkSession,
    data_dir: str,
    *table_names: str,
    sales_columns: Sequence[str] = _SALES_COLUMNS,
    keep_first: KeepFirst = first_per_key,
) -> dict[str, DataFrame]:
    """Build the requested gold tables for the full sales period from a directory of raw tables."""
    silver = silver_view(
        raw_tables(spark, data_dir),
        every_sale="fact_sales" in table_names,
        keep_first=keep_first,
    )
    return derive_gold(
        materialize_shared_silver(table_names, silver, sales_columns), table_names
    )

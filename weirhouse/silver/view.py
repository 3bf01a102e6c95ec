"""Silver tables computed directly from raw input, for queries that do not need a persisted lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from weirhouse.operators.dedupe import KeepFirst, first_per_key
from weirhouse.session import map_concurrently
from weirhouse.silver.exports import EXPORTS, clean_export
from weirhouse.silver.invoices import (
    invoice_headers,
    invoice_lines,
    invoice_pages,
    latest_invoice_per_order,
    parse_items,
)
from weirhouse.silver.sales import SALES_OUTLINE_TABLE, lines_per_order, sales_lines
from weirhouse.silver.tweets import clean_tweets
from weirhouse.sources.raw import raw_tables
from weirhouse.sources.tables import DerivedTables, Tables, cluster_by_day

# Parser and raw source table for each silver table parsed from a non-export source.
_PARSED_TABLES = {
    "invoice_header": (invoice_headers, "invoice_pages"),
    "invoice_line": (invoice_lines, "invoice_pages"),
    "sentiment": (clean_tweets, "tweets"),
}

# Persisted sales get a separate date column: Spark pushes Parquet filters down for DATE, but not for TIMESTAMP_NTZ.
ORDER_DAY = "order_day"


def apply_storage_layout(table_name: str, df: DataFrame) -> DataFrame:
    """Cluster ``sales`` or ``sentiment`` by day so that date-range scans can skip files."""
    if table_name == "sentiment":
        return cluster_by_day(df, "event_date", "tweet_id")
    return cluster_by_day(with_order_day(df), ORDER_DAY, "sales_line_id")


def with_order_day(sales_df: DataFrame) -> DataFrame:
    """Add the date column used for data skipping on persisted sales lines."""
    return sales_df.withColumn(ORDER_DAY, col("order_date").cast("date"))


def silver_view(
    raw: Tables, every_sale: bool = True, keep_first: KeepFirst = first_per_key
) -> Tables:
    """Return the same tables that the silver jobs persist, as lazy DataFrames.

    If ``every_sale`` is false, the much smaller ``sales_outline`` replaces ``sales``. Callers that read most
    columns should pass ``first_in_place`` as ``keep_first``; a table's keys are then counted when it is accessed.
    """

    def build_table(name: str) -> DataFrame:
        if name in EXPORTS:
            return clean_export(name, raw[EXPORTS[name].source], keep_first)
        if name in _PARSED_TABLES:
            parse, source = _PARSED_TABLES[name]
            return parse(raw[source], keep_first)
        # No parsed invoices are available to reuse, so parse only the latest page of each order.
        items_df = parse_items(
            latest_invoice_per_order(invoice_pages(raw["invoice_pages"]), keep_first)
        )
        if name == SALES_OUTLINE_TABLE:
            return lines_per_order(silver, items_df)
        return sales_lines(
            map_concurrently(
                silver.__getitem__, ("salesorderheader", "salesorderdetail", "product")
            ),
            items_df,
        )

    silver = DerivedTables(
        [*EXPORTS, *_PARSED_TABLES, "sales" if every_sale else SALES_OUTLINE_TABLE],
        build_table,
    )
    return silver


def silver_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Return the silver view of the raw tables in ``data_dir``."""
    return silver_view(raw_tables(spark, data_dir))

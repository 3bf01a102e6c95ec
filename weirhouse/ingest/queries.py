"""Ingestion jobs and file readers that run on a directory of raw tables. Jobs write to a scratch directory."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.money import sum_counts_or_zero
from weirhouse.ingest.orders import get_order_period, split_by_channel
from weirhouse.ingest.registry import get_registry_status
from weirhouse.operators.profile import with_labels
from weirhouse.silver.tweets import deduplicate_records
from weirhouse.sources.csv_files import csv_cells
from weirhouse.sources.lake import scratch_layer
from weirhouse.sources.raw import EXPORT_TABLES, raw_tables
from weirhouse.sources.scratch import scratch_folder
from weirhouse.sources.tables import union_by_name

log = logging.getLogger(__name__)

# Silver's source tables, plus the carrier lookup used by invoices.
TABLES_TO_EXTRACT = (*EXPORT_TABLES, "shipmethod")


def split_orders_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw orders and their lines into online and offline CSV partitions and return the rows read back."""
    written_tables = split_by_channel(
        raw_tables(spark, data_dir), scratch_folder(spark, "channels")
    )
    return union_by_name(
        with_labels(
            df.select("channel", "row_no", "salesorderid").fillna(""), table_name=name
        )
        for name, (df, _) in written_tables.items()
    )


def order_date_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range of the raw order export, which is also the range for tweet collection."""
    return get_order_period(raw_tables(spark, data_dir)["salesorderheader"])


def export_registry_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered table with its latest staged export, if any."""
    return get_registry_status(raw_tables(spark, data_dir)["source_files"])

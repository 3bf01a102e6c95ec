"""Base class and helpers for streaming loads that commit each micro-batch atomically to a set of tables.

These loads accept arbitrarily late data, so their state is unbounded. It is therefore kept in
Parquet tables, where a key column is cheap to scan, rather than in Spark's state store with a watermark.
Each table uses tiered compaction and is sorted by key, so a batch reads few directories and skips
files outside its key range.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, lit, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from weirhouse.errors import MissingInputError
from weirhouse.session import map_concurrently
from weirhouse.sources import storage
from weirhouse.sources.commits import Change, TableSet

PROGRESS_FOLDER = "_progress"


def start_query(
    writer: DataStreamWriter, root: str, until_caught_up: bool
) -> StreamingQuery:
    """Start a query checkpointed under ``root``. With ``until_caught_up``, stop after processing available data."""
    writer = writer.option("checkpointLocation", f"{root}/{PROGRESS_FOLDER}")
    return (writer.trigger(availableNow=True) if until_caught_up else writer).start()


def build_key_range_filters(batch_df: DataFrame, *keys: str) -> dict[str, Column]:
    """Build a predicate per key column from the batch's min/max values, enabling Parquet data skipping."""
    bounds = batch_df.agg(
        *[struct(F.min(key), F.max(key), bool_or(isnull(key))) for key in keys]
    ).first()
    return {
        key: col(key).between(low, high) | (isnull(key) & lit(bool(has_null)))
        for key, (low, high, has_null) in zip(keys, bounds)
    }


class StreamingLoad(ABC):
    """Base class for loads that update the ``SCHEMAS`` tables under one root directory with exactly-once semantics."""

    SCHEMAS: ClassVar[Mapping[str, str]]
    # Sort columns for each table that accumulates rows across batches.
    ORDER: ClassVar[Mapping[str, Sequence[str]]]

    def __init__(self, spark: SparkSession, root: str):
        self.tables = TableSet(spark, root, self.SCHEMAS)

    def start(
        self, stream_df: DataFrame, until_caught_up: bool = False
    ) -> StreamingQuery:
        """Start the load, or resume it from its checkpoint."""
        spark, root = self.tables.spark, self.tables.root
        if self.tables.current().number and not storage.exists(
            spark, f"{root}/{PROGRESS_FOLDER}"
        ):
            raise MissingInputError(
                f"{root} holds loaded tables but not the progress of the stream that filled them"
            )
        return start_query(
            stream_df.writeStream.foreachBatch(self.apply), root, until_caught_up
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch, caching it so it is read once. The commit records its ID, so replays are idempotent."""
        change = self.tables.begin()
        if batch_id > change.base.notes.get("batch_id", -1):
            try:
                self.merge(batch_df.persist(), change)
            finally:
                batch_df.unpersist()
            map_concurrently(
                lambda table_name: change.merge_tiers(
                    table_name, self.ORDER[table_name]
                ),
                self.ORDER,
            )
            change.commit(batch_id=batch_id)

    @abstractmethod
    def merge(self, batch_df: DataFrame, change: Change) -> None:
        """Stage a micro-batch's writes on top of the ``change.base`` snapshot."""

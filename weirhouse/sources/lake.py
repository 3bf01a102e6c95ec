"""Data lake layout: raw bronze files and the silver, gold and model tables."""

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession

from weirhouse.errors import ConcurrentWriteError
from weirhouse.sources import storage
from weirhouse.sources.scratch import scratch_folder
from weirhouse.sources.tables import TableFolder, parquet_write_options, write_table

log = logging.getLogger(__name__)

# Archive folder for replaced files.
SUPERSEDED_FOLDER = "_superseded"
_STAGING_FOLDER = "_drafts"

# Metrics for each table a job wrote: the row count (``rows``) and any job-specific metrics.
JobReport = dict[str, dict[str, int]]

# The pipeline branch that produces each table. Unlisted tables come from the sales branch.
_JOB_BY_TABLE = {
    "invoice_header": "document",
    "invoice_line": "document",
    "sentiment": "social",
    "productinventory": "inventory",
    "location": "inventory",
    "dim_location": "inventory",
    "fact_inventory": "inventory",
}


class StagingArea(TableFolder):
    """Tables and files staged for a layer but not yet visible to readers."""

    def write(
        self,
        name: str,
        rows: DataFrame,
        options: Mapping[str, str] | None = None,
        **metrics: Column,
    ) -> dict[str, int]:
        """Write a table with additional Parquet ``options``; log and return its row count and ``metrics``."""
        written = write_table(
            rows,
            self.path(name),
            options={**parquet_write_options(name), **(options or {})},
            **metrics,
        )
        self._schemas[name] = rows.schema
        log.info("wrote %s: %s", name, written.metrics)
        return written.metrics


class Layer(TableFolder):
    """Tables rebuilt by full refresh. The old version stays in place until the new one is completely written."""

    def __contains__(self, name: object) -> bool:
        return storage.exists(self.spark, f"{self.path(name)}/_SUCCESS")

    def write(
        self,
        name: str,
        rows: DataFrame,
        options: Mapping[str, str] | None = None,
        **metrics: Column,
    ) -> dict[str, int]:
        """Write a table, replacing any previous version; log and return its row count and ``metrics``."""
        with self.drafting() as staging:
            return staging.write(name, rows, options, **metrics)

    @contextmanager
    def drafting(self, commit_marker: str | None = None) -> Iterator[StagingArea]:
        """Yield a staging area and publish its contents on exit. Nothing is published if the block raises.

        Replaced tables and files are archived in ``_superseded``. The ``commit_marker`` file is archived first
        and published last, so it is never present while the layer holds a mix of versions.
        """
        version = f"{datetime.now(UTC):%Y%m%d%H%M%S}-{uuid.uuid4().hex[:8]}"
        staging = StagingArea(self.spark, f"{self.root}/{_STAGING_FOLDER}/{version}")
        yield staging
        staged_names = sorted(
            storage.list_child_names(self.spark, staging.root),
            key=lambda name: name != commit_marker,
        )
        for name in filter(
            lambda name: storage.exists(self.spark, f"{self.root}/{name}"), staged_names
        ):
            storage.make_folder(
                self.spark,
                archive_folder := f"{self.root}/{SUPERSEDED_FOLDER}/{version}",
            )
            self._move(f"{self.root}/{name}", f"{archive_folder}/{name}")
        for name in reversed(staged_names):
            self._move(f"{staging.root}/{name}", f"{self.root}/{name}")
        storage.remove_folder(self.spark, staging.root, with_content=False)
        self._schemas |= staging._schemas

    def _move(self, source: str, target: str) -> None:
        if not storage.rename(self.spark, source, target):
            raise ConcurrentWriteError(f"another writer has changed {target}")

    def _describe_missing(self, name: str) -> str:
        return f"{super()._describe_missing(name)}; the {_JOB_BY_TABLE.get(name, 'sales')} branch makes it"


class Lake:
    """The layers of a data lake under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bronze_dir = f"{self.root}/bronze"
        self.silver = Layer(spark, f"{self.root}/silver")
        self.gold = Layer(spark, f"{self.root}/gold")
        self.model = Layer(spark, f"{self.root}/model")


def scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty temporary lake for a one-off run. It is deleted when the application exits."""
    return Lake(spark, scratch_folder(spark, "lake"))


def scratch_layer(spark: SparkSession, prefix: str) -> Layer:
    """Create an empty temporary layer for a one-off run. It is deleted when the application exits."""
    return Layer(spark, scratch_folder(spark, prefix))

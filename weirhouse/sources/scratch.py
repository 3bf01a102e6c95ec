"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss, allows column pruning in later steps, and gives
the optimizer accurate size statistics.
"""

import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from weirhouse.errors import MissingInputError
from weirhouse.sources import storage
from weirhouse.sources.tables import ObservedTable, write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# This application's scratch folders, keyed by shared parent folder.
_app_scratch_folders: dict[str, str] = {}


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise MissingInputError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path that all executors can access. It is deleted when the application exits."""
    shared_root = _shared_folder(spark)
    if shared_root not in _app_scratch_folders:
        _app_scratch_folders[shared_root] = storage.make_session_folder(
            spark, shared_root
        )
    return f"{_app_scratch_folders[shared_root]}/{prefix}-{uuid.uuid4().hex}"


def stage(
    rows: DataFrame, options: Mapping[str, str] | None = None, **metrics: Column
) -> ObservedTable:
    """Materialize ``rows`` as a scratch table with Parquet ``options``, collecting ``metrics`` in the same pass."""
    return write_table(
        rows, scratch_folder(rows.sparkSession, "stage"), options=options, **metrics
    )


class IterationCheckpoints:
    """Checkpoints for an iterative computation. Only the latest one is retained."""

    def __init__(self):
        self._folder: str | None = None

    def stage(self, rows: DataFrame, **metrics: Column) -> ObservedTable:
        """Materialize ``rows`` like ``stage``, then delete the previous checkpoint, which ``rows`` may depend on."""
        folder = scratch_folder(rows.sparkSession, "pass")
        written = write_table(rows, folder, **metrics)
        if self._folder:
            storage.remove_folder(rows.sparkSession, self._folder, with_content=True)
        self._folder = folder
        return written

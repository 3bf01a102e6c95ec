"""Read the latest CSV exports directly from a staging directory."""

import re

from pyspark.sql import SparkSession

from weirhouse.sources import storage
from weirhouse.sources.csv_files import read_repaired_csv
from weirhouse.sources.files import SUCCESS_MARKER
from weirhouse.sources.tables import DerivedTables, Tables


def read_staged_exports(spark: SparkSession, export_dir: str) -> Tables:
    """Read the latest ``<table>/<table>_<timestamp>`` export of each table, repairing malformed CSV.

    An export is a '.csv' file or a directory of part files with a success marker. Exports are ordered
    by the timestamp in their name, not by modification time.
    """
    latest_paths = {
        table: path
        for table in storage.list_child_names(spark, export_dir)
        if (path := _find_latest_export(spark, export_dir, table))
    }
    return DerivedTables(
        latest_paths, lambda table: read_repaired_csv(spark, latest_paths[table])
    )


def _find_latest_export(spark: SparkSession, export_dir: str, table: str) -> str | None:
    is_export = re.compile(rf"{re.escape(table)}_[0-9]{{12}}(\.csv)?").fullmatch
    names = filter(
        is_export, reversed(storage.list_child_names(spark, f"{export_dir}/{table}"))
    )
    paths = (f"{export_dir}/{table}/{name}" for name in names)
    completed_paths = (
        path
        for path in paths
        if path.endswith(".csv") or storage.exists(spark, f"{path}/{SUCCESS_MARKER}")
    )
    return next(completed_paths, None)

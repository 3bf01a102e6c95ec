"""Atomic multi-table commits for Parquet tables.

A transaction writes new folders, then a single numbered commit file that lists the folders of every table.
Readers see only what the latest commit lists. A writer that fails midway therefore exposes no partial
data and can be retried safely. Existing files are never modified or deleted.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from weirhouse.errors import ConcurrentWriteError, MissingInputError
from weirhouse.session import map_concurrently
from weirhouse.sources import storage
from weirhouse.sources.tables import (
    ObservedTable,
    Tables,
    parquet_write_options,
    create_local_dataframe,
    write_table,
)

FOLDERS_PER_TIER = 4
_TIER_MARKER = "-tier"


class TableSet:
    """Tables with declared schemas under one root folder. Supports a single writer and concurrent readers."""

    def __init__(
        self, spark: SparkSession, root: str, schemas: Mapping[str, StructType | str]
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = {
            name: StructType.fromDDL(schema) if isinstance(schema, str) else schema
            for name, schema in schemas.items()
        }

    def current(self) -> "Snapshot":
        """Return the snapshot at the latest commit. All tables are empty before the first commit."""
        commit_number = self._last_commit()
        manifest = (
            json.loads(storage.read_text(self.spark, self.commit_path(commit_number)))
            if commit_number
            else {}
        )
        return Snapshot(self, commit_number, **manifest)

    def begin(self, overwrite: bool = False) -> "Change":
        """Begin a transaction on the current snapshot. With ``overwrite``, it replaces all tables."""
        snapshot = self.current()
        return Change(Snapshot(self, snapshot.number) if overwrite else snapshot)

    def compact(self) -> None:
        """Compact each table that spans multiple folders into one folder of well-sized files."""
        transaction = self.begin()
        for name, folders in transaction.base.folders.items():
            if len(folders) > 1:
                transaction.replace(name, transaction.base[name].hint("rebalance"))
        transaction.commit()

    def unreferenced_folders(self) -> list[str]:
        """List folders left by failed or superseded transactions. They are safe to delete once no job is running."""
        referenced_folders = self.current().folders
        return [
            f"{self.root}/{name}/{folder}"
            for name in self.schemas
            for folder in storage.list_child_names(self.spark, f"{self.root}/{name}")
            if folder not in referenced_folders.get(name, ())
        ]

    def commit_path(self, commit_number: int) -> str:
        """Return the path of a commit file, whether or not it exists."""
        return f"{self.root}/_commits/{commit_number:010d}.json"

    def _last_commit(self) -> int:
        """Find the latest commit number by exponential search. Numbers have no gaps, so no listing is needed."""

        def is_unused(commit_number: int) -> bool:
            return not storage.exists(self.spark, self.commit_path(commit_number))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
            )
            - 1
        )


@dataclass(frozen=True, eq=False)
class Snapshot(Tables):
    """The tables and writer-supplied metadata (``notes``) as of one commit, isolated from later commits."""

    table_set: TableSet
    number: int
    folders: Mapping[str, list[str]] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)

    def has_rows(self, name: str) -> bool:
        """Return whether the table is non-empty, without reading any data."""
        return bool(self.folders.get(name))

    def __contains__(self, name: object) -> bool:
        return name in self.table_set.schemas

    def __getitem__(self, name: str) -> DataFrame:
        table_set = self.table_set
        if name not in self:
            raise MissingInputError(f"{table_set.root} has no table '{name}'")
        if not self.has_rows(name):
            return create_local_dataframe(table_set.spark, [], table_set.schemas[name])
        paths = [f"{table_set.root}/{name}/{folder}" for folder in self.folders[name]]
        return table_set.spark.read.schema(table_set.schemas[name]).parquet(*paths)

    def __iter__(self) -> Iterator[str]:
        return iter(self.table_set.schemas)

    def __len__(self) -> int:
        return len(self.table_set.schemas)


class Change:
    """A transaction on top of the ``base`` snapshot. Its writes are not visible to readers until ``commit``."""

    def __init__(self, base: Snapshot):
        self.base = base
        self.number = base.number + 1
        self._tables = base.table_set
        self._folders = {name: list(folders) for name, folders in base.folders.items()}

    def append(self, name: str, rows: DataFrame, **metrics: Column) -> ObservedTable:
        """Append rows to a table and return only those rows, read back from storage."""
        return self._write(name, rows, 0, **metrics)

    def merge_tiers(self, name: str, sort_columns: Sequence[str]) -> None:
        """Run tiered compaction on a table, sorting the merged rows by ``sort_columns``.

        Whenever the newest ``FOLDERS_PER_TIER`` folders share a tier, they are merged into one folder of the next
        tier. Folder count and write amplification therefore grow logarithmically with the number of appends.
        """
        folders = self._folders.get(name, [])
        tier = 0
        lookback = FOLDERS_PER_TIER
        while len(folders) >= lookback and _parse_tier(folders[-lookback]) == tier:
            tier = tier + 1
            lookback = lookback + FOLDERS_PER_TIER - 1
        if tier:
            merge_start = len(folders) - lookback + FOLDERS_PER_TIER - 1
            merged_df = Snapshot(
                self._tables, self.number, {name: folders[merge_start:]}
            )[name]
            self._folders[name] = folders[:merge_start]
            self._write(name, merged_df.orderBy(*sort_columns), tier)

    def append_all(self, **rows: DataFrame) -> dict[str, ObservedTable]:
        """Append rows to several tables concurrently."""
        return map_concurrently(lambda name: self.append(name, rows[name]), rows)

    def replace(self, name: str, rows: DataFrame, **metrics: Column) -> ObservedTable:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self._folders[name] = []
        return self.append(name, rows, **metrics)

    def commit(self, **metadata: Any) -> None:
        """Publish all writes atomically, merging ``metadata`` with the base snapshot's ``notes``."""
        spark = self._tables.spark
        path = self._tables.commit_path(self.number)
        pending_path = f"{path}.{uuid.uuid4().hex}.pending"
        manifest = {"folders": self._folders, "notes": {**self.base.notes, **metadata}}
        storage.write_text(spark, pending_path, json.dumps(manifest, indent=1))
        if not storage.rename(spark, pending_path, path):
            raise ConcurrentWriteError(f"another writer has already made {path}")

    def _write(
        self, name: str, rows: DataFrame, tier: int, **metrics: Column
    ) -> ObservedTable:
        folder = f"{self.number:010d}-{uuid.uuid4().hex[:12]}{_TIER_MARKER}{tier}"
        conformed_df = rows.select(*self._tables.schemas[name].names).to(
            self._tables.schemas[name]
        )
        written = write_table(
            conformed_df,
            f"{self._tables.root}/{name}/{folder}",
            options=parquet_write_options(name),
            **metrics,
        )
        if written.metrics["rows"]:
            self._folders.setdefault(name, []).append(folder)
        return written


def _parse_tier(folder: str) -> int:
    return int(folder.partition(_TIER_MARKER)[2] or 0)

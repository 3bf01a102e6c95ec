"""Collections of named tables, stored as Parquet in a folder or built lazily on first access."""

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weirhouse.errors import MissingInputError
from weirhouse.sources import storage

Tables = Mapping[str, DataFrame]

_SUFFIX = ".parquet"

# Tables with one row per line item, tweet or stock count are highly compressed. The tables they join to are not,
# because Spark uses file size to decide whether a table is small enough to broadcast.
_BULK_TABLES = (
    "salesorderdetail",
    "invoice_line",
    "sales",
    "sentiment",
    "productinventory",
    "fact_sales",
    "fact_sentiment",
    "fact_inventory",
)
HIGH_COMPRESSION_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

# Header tables use the same codec without delta encoding, which would shrink ascending IDs to almost nothing.
_HEADER_TABLES = ("salesorderheader", "invoice_header")

# Target Parquet page count for a sorted table, and the maximum rows per page, which takes precedence.
_PAGES, _MOST_PAGE_ROWS = 256, 8192


class ObservedTable(NamedTuple):
    """A table and the metrics collected while it was computed."""

    table: DataFrame
    metrics: dict[str, Any]


def parquet_write_options(name: str) -> dict[str, str]:
    """Return the Parquet compression and encoding options for a lake or warehouse table."""
    if name in _HEADER_TABLES:
        return {"compression": HIGH_COMPRESSION_OPTIONS["compression"]}
    return dict(HIGH_COMPRESSION_OPTIONS) if name in _BULK_TABLES else {}


def small_page_options(row_count: int) -> dict[str, str]:
    """Return page size options for about ``row_count`` rows, so that range scans of sorted files skip most pages."""
    rows_per_page = min(row_count // _PAGES + 1, _MOST_PAGE_ROWS)
    # The writer never closes a page before its first size check, which happens after 100 rows by default.
    return {
        "parquet.page.row.count.limit": str(rows_per_page),
        "parquet.page.size.row.check.min": str(min(rows_per_page, 100)),
    }


def write_table(
    rows: DataFrame,
    path: str,
    mode: str = "errorifexists",
    options: Mapping[str, str] | None = None,
    **metrics: Column,
) -> ObservedTable:
    """Write Parquet, collecting the row count (``rows``) and ``metrics`` in the same pass; return the stored table."""
    observation = Observation()
    metric_columns = [
        column.alias(name) for name, column in {"rows": count("*"), **metrics}.items()
    ]
    rows.observe(observation, *metric_columns).write.mode(mode).options(
        **options or {}
    ).parquet(path)
    return ObservedTable(
        rows.sparkSession.read.schema(rows.schema).parquet(path), observation.get
    )


def cluster_by_day(rows: DataFrame, date_column: str, id_column: str) -> DataFrame:
    """Range-partition and sort by date so that each file covers few days and date-range scans can skip files.

    ``id_column`` splits a high-volume day across several files.
    """
    return rows.repartitionByRange(date_column, id_column).sortWithinPartitions(
        date_column
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame backed by a local relation, which has a known size and needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


class TableFolder(Tables):
    """Tables stored at ``<root>/<name>.parquet``, each a single file or a folder of files."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schemas: Mapping[str, StructType | str] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self._schemas = dict(schemas or {})

    def path(self, name: str) -> str:
        """Return the table's storage path, whether or not it exists."""
        return f"{self.root}/{name}{_SUFFIX}"

    def require(self, *names: str) -> None:
        """Check that the given tables exist, raising ``MissingInputError`` that lists any missing ones."""
        if missing := [name for name in names if name not in self]:
            raise MissingInputError("\n".join(map(self._describe_missing, missing)))

    def __contains__(self, name: object) -> bool:
        return storage.exists(self.spark, self.path(name))

    def __getitem__(self, name: str) -> DataFrame:
        self.require(name)
        reader = (
            self.spark.read.schema(self._schemas[name])
            if name in self._schemas
            else self.spark.read
        )
        return reader.parquet(self.path(name))

    def __iter__(self) -> Iterator[str]:
        children = storage.list_child_names(self.spark, self.root)
        names = (
            child.removesuffix(_SUFFIX) for child in children if child.endswith(_SUFFIX)
        )
        return (name for name in names if name in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def _describe_missing(self, name: str) -> str:
        return f"table '{name}' is missing from {self.root}"


class CatalogSchema(Tables):
    """The base tables of a schema in the session's catalog, excluding views. Empty if the schema does not exist."""

    def __init__(self, spark: SparkSession, schema: str):
        self._spark = spark
        self._schema = schema

    def __getitem__(self, name: str) -> DataFrame:
        return self._spark.table(f"{self._schema}.`{name}`")

    def __contains__(self, name: object) -> bool:
        return name in list(self)

    def __iter__(self) -> Iterator[str]:
        catalog = self._spark.catalog
        tables = (
            catalog.listTables(self._schema)
            if catalog.databaseExists(self._schema)
            else []
        )
        return iter(
            sorted(
                table.name
                for table in tables
                if not table.isTemporary and table.tableType != "VIEW"
            )
        )

    def __len__(self) -> int:
        return sum(1 for _ in self)


class DerivedTables(Tables):
    """A thread-safe collection of tables, each built once on first access."""

    def __init__(self, names: Iterable[str], build: Callable[[str], DataFrame]):
        self._build = build
        self._locks = {name: threading.Lock() for name in names}
        self._built: dict[str, DataFrame] = {}

    def __contains__(self, name: object) -> bool:
        return name in self._locks

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise MissingInputError(
                f"table '{name}' is missing; there are: {', '.join(self) or 'none'}"
            )
        with self._locks[name]:
            if name not in self._built:
                self._built[name] = self._build(name)
            return self._built[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._locks)

    def __len__(self) -> int:
        return len(self._locks)

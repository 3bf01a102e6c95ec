"""Registry of expected source tables, with helpers to find their exports in a staging directory."""

import gzip
import io

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count_distinct,
    lit,
    octet_length,
    regexp_extract,
    replace,
    substring,
    udf,
    when,
    zeroifnull,
)

from weirhouse.sources.tables import create_local_dataframe

# Registered tables, grouped by source database schema.
REGISTRY = {
    "sales": (
        "salesorderheader",
        "salesorderdetail",
        "salesorderheadersalesreason",
        "customer",
        "creditcard",
        "personcreditcard",
        "currency",
        "currencyrate",
        "countryregioncurrency",
        "salesperson",
        "salespersonquotahistory",
        "salesreason",
        "salestaxrate",
        "salesterritory",
        "salesterritoryhistory",
        "shoppingcartitem",
        "specialoffer",
        "specialofferproduct",
        "store",
    ),
    "production": (
        "product",
        "productsubcategory",
        "productcategory",
        "productinventory",
        "location",
    ),
    "person": ("address", "person"),
    "purchasing": ("shipmethod",),
}
SCHEMA_BY_TABLE = {
    table: schema for schema, tables in REGISTRY.items() for table in tables
}

# Both match exports/<table>/<table>_*.csv. The second also matches plain or gzipped part files
# under exports/<table>/<table>_<timestamp>.
_EXPORT_FILE = r"\A(exports/([^/]+)/\2_[^/]*)\.csv\z"
_EXPORT_FILE_OR_PART = r"\A(exports/([^/]+)/\2_(?:[0-9]{12}(?=/part-)|[^/]*(?=\.csv\z)))(?:/part-[^/]*)?\.csv(?:\.gz)?\z"


def find_export_files(files: DataFrame, include_part_files: bool = False) -> DataFrame:
    """Filter ``files`` to exports of registered tables, adding ``table_name`` and ``export_path``.

    An export is a single CSV file or, with ``include_part_files``, a directory of part files.
    ``export_path`` ends in '.csv' in both cases.
    """
    pattern = _EXPORT_FILE_OR_PART if include_part_files else _EXPORT_FILE
    table_name = regexp_extract("path", pattern, 2)
    export_path = concat(regexp_extract("path", pattern, 1), lit(".csv"))
    registered_files = files.where(
        col("path").startswith("exports/") & table_name.isin(*SCHEMA_BY_TABLE)
    )
    return registered_files.withColumns(
        {"table_name": table_name, "export_path": export_path}
    )


def get_latest_exports(exports: DataFrame) -> DataFrame:
    """Aggregate ``find_export_files`` output to ``export_count`` and max ``export_path`` per table, without reading content."""
    return exports.groupBy("table_name").agg(
        count_distinct("export_path").alias("export_count"),
        F.max("export_path").alias("export_path"),
    )


def count_data_lines(content_column: str) -> Column:
    """Count the physical lines of a CSV file, excluding the header, without decoding its bytes."""
    newline = lit(b"\n")
    without_newlines = replace(col(content_column).cast("string"), lit("\n"))
    ends_with_newline = substring(content_column, -1, 1) == newline
    newline_count = octet_length(content_column) - octet_length(without_newlines)
    return (newline_count - ends_with_newline.cast("int")).cast("bigint")


def export_lines(include_part_files: bool) -> Column:
    """Count the data lines of a file from ``find_export_files``. Gzipped part files are decompressed as a stream."""
    if not include_part_files:
        return count_data_lines("content")

    @udf("bigint", useArrow=False)
    def count_gzip_lines(content: bytes | None) -> int | None:
        if content is None:
            return None
        with io.BufferedReader(gzip.open(io.BytesIO(content))) as reader:
            return max(sum(1 for _ in reader) - 1, 0)

    return coalesce(
        count_gzip_lines(when(col("path").endswith(".gz"), col("content"))),
        count_data_lines("content"),
    )


def get_registry_status(
    files: DataFrame, include_part_files: bool = False
) -> DataFrame:
    """Return each registered table's export count, plus the path and row count of its latest export.

    The latest-export lookup has at most one row per registered table, so it is broadcast to avoid
    shuffling file content.
    """
    exports = find_export_files(files, include_part_files)
    latest_files = exports.join(
        broadcast(get_latest_exports(exports)), ["table_name", "export_path"]
    )
    latest_files = latest_files.withColumn("lines", export_lines(include_part_files))
    row_counts = latest_files.groupBy("table_name", "export_count", "export_path").agg(
        F.sum("lines").alias("row_count")
    )
    registry = create_local_dataframe(
        files.sparkSession,
        SCHEMA_BY_TABLE.items(),
        "table_name string, source_schema string",
    )
    return registry.join(row_counts, "table_name", "left").select(
        "table_name",
        "source_schema",
        zeroifnull("export_count").alias("export_count"),
        col("export_path").alias("latest_path"),
        "row_count",
    )

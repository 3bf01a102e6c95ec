"""CSV support for two layouts: one large table with a uniform schema, and many small files with differing headers.

Spark's reader maps cells to columns by position, which suits the first layout. For the second,
files are passed as rows of ``path`` and ``content``, and each is parsed using its own header.
"""

import csv
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    col,
    concat,
    get,
    length,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    replace,
    size,
    split,
    substr,
    transform,
    translate,
    try_element_at,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from weirhouse.functions.text import (
    decode_utf8,
    first_non_blank,
    normalize_label,
    empty_if_null,
    strip,
)
from weirhouse.operators.numbering import position_in_files
from weirhouse.sources.raw import plain_header

# These options preserve quotes, backslashes, line breaks and leading or trailing whitespace on a round trip.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Characters removed from header names during repair.
_HEADER_STRIP_CHARS = ' _"'

# Possessive quantifiers keep the regex engine from recursing, so cells may be of any length.
_QUOTED_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_CELL_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)(?:\r?\n|\z)"
_CELL_AND_COMMA_PATTERN = rf"((?:{_QUOTED_PATTERN})?+[^,]*+),"


def write_csv(
    df: DataFrame, path: str, *partition_columns: str, gzipped: bool = False
) -> None:
    """Write a new folder of UTF-8 CSV files with headers; null and '' both become an empty cell.

    Timestamps use the format that the cell parsing rules expect. Timezone-aware values are written in UTC.
    """
    timestamp_options = {
        "timestampFormat": _TIME_FORMAT,
        "timestampNTZFormat": _TIME_FORMAT,
        "timeZone": "UTC",
    }
    writer = df.write.options(
        **_DIALECT, **timestamp_options, quoteAll=True, lineSep="\n"
    ).partitionBy(*partition_columns)
    writer.csv(path, compression="gzip" if gzipped else None)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    single_line_records: bool = False,
) -> DataFrame:
    """Read a CSV file or a folder of CSV files, failing if a header does not match the schema.

    Cells may contain line breaks, so by default a file is not splittable and is read by a single task. Set
    ``single_line_records`` to split large files across tasks. In a file with CRLF line endings, Spark reads
    a quoted CRLF as LF.
    """
    return spark.read.options(
        **_DIALECT, multiLine=not single_line_records, enforceSchema=False
    ).csv(path, schema)


def read_repaired_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a possibly malformed export of any size as non-null string columns plus ``row_no``.

    Applies the same repairs as ``csv_records``, but streams the data through Spark's CSV reader.
    """
    header = read_header(spark, path)
    cells = array(*[empty_if_null(f"_c{index}") for index in range(len(header))])
    schema = string_schema([f"_c{index}" for index in range(len(header))])
    if len(header) == 1 and "," in header[0]:
        header, cells = next(csv.reader(header)), _split_record(empty_if_null("_c0"))
    records_df = spark.read.options(**_DIALECT, multiLine=True).csv(path, schema)
    records_df = records_df.select(
        cells.cast("array<string>").alias("cells"),
        position_in_files().alias("position"),
    )
    column_names = (
        re.sub(f"[{_HEADER_STRIP_CHARS}]", "", plain_header(name)) for name in header
    )
    columns = {
        name: empty_if_null(get("cells", index))
        for index, name in enumerate(column_names)
    }
    columns["row_no"] = (
        columns.pop("rowno").try_cast("bigint")
        if "rowno" in columns
        else col("position")
    )
    non_blank_df = records_df.where(strip(array_join("cells", "")) != "")
    return non_blank_df.select(*[cell.alias(name) for name, cell in columns.items()])


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a CSV file or folder, reading only the first record."""
    return (
        spark.read.options(**_DIALECT, multiLine=True, inferSchema=False)
        .csv(path)
        .columns
    )


def string_schema(columns: Sequence[str]) -> StructType:
    """Build an all-string schema for an export. The cell parsing rules convert the types later."""
    return StructType([StructField(name, StringType()) for name in columns])


def csv_records(files_df: DataFrame, repair: bool = False) -> DataFrame:
    """Return ``path``, ``header``, ``record_no`` and ``cells`` for each data record, skipping empty lines.

    Header names are trimmed and lowercased. ``repair`` also removes spaces, underscores and quotes from
    them, drops records whose cells are all blank, and unwraps files in which each record was quoted as
    a single cell.
    """
    parsed_df = _tables(files_df, repair)
    data_records = F.slice("records", 2, size("records"))
    if repair:
        data_records = F.filter(
            data_records, lambda cells: strip(array_join(cells, "")) != ""
        )
    return parsed_df.select(
        "path", "header", posexplode(data_records).alias("index", "cells")
    ).select(
        "path", "header", (col("index") + 1).cast("bigint").alias("record_no"), "cells"
    )


def csv_headers(files_df: DataFrame) -> DataFrame:
    """Replace each file's ``content`` with its parsed ``header``, which is null for an empty file."""
    return _tables(files_df, repair=False).drop("records")


def csv_cells(records_df: DataFrame) -> DataFrame:
    """Explode records into one row per cell, padding each with '' or truncating it to the header length.

    Headers are never empty. The outer explode keeps Spark from parsing each file again to check that.
    """
    cells_df = records_df.select(
        "path",
        "record_no",
        "cells",
        posexplode_outer("header").alias("index", "column_name"),
    )
    return cells_df.select(
        "path",
        "record_no",
        (col("index") + 1).cast("bigint").alias("column_no"),
        "column_name",
        empty_if_null(get("cells", "index")).alias("value"),
    )


def cell_named(name: str) -> Column:
    """Look up a record's cell by column name; null if the column or the cell is missing."""
    return get("cells", array_position("header", name).cast("int") - 1)


def first_present(column_names: Sequence[str]) -> Column:
    """Return the cell from the first of these columns that exists in the file's header, even if it is blank."""
    positions = array_remove(
        array(*[array_position("header", name) for name in column_names]), 0
    )
    return try_element_at("cells", get(positions, 0).cast("int"))


def first_filled(column_names: Sequence[str]) -> Column:
    """Return the first non-blank cell among these columns, trimmed, or '' if there is none."""
    return first_non_blank(*map(cell_named, column_names))


def _tables(files_df: DataFrame, repair: bool) -> DataFrame:
    raw_records = array_remove(
        regexp_extract_all(decode_utf8("content"), lit(_RECORD_PATTERN), 1), ""
    )
    parsed_df = files_df.withColumn(
        "records", transform(raw_records, _split_record)
    ).drop("content")
    header = get("records", 0)
    if not repair:
        return parsed_df.withColumn(
            "header", transform(header, lambda name: normalize_label(name))
        )
    is_wrapped = (size(header) == 1) & get(header, 0).contains(",")
    unwrapped = transform("records", lambda cells: _split_record(get(cells, 0)))
    parsed_df = parsed_df.withColumn(
        "records", when(is_wrapped, unwrapped).otherwise(col("records"))
    )
    return parsed_df.withColumn(
        "header",
        transform(
            header,
            lambda name: translate(normalize_label(name), _HEADER_STRIP_CHARS, ""),
        ),
    )


def _split_record(record: Column) -> Column:
    def unquote(cell: Column) -> Column:
        inner = substr(cell, lit(2), length(cell) - 2)
        return when(cell.like('"%"'), replace(inner, lit('""'), lit('"'))).otherwise(
            cell
        )

    cells = regexp_extract_all(
        concat(record, lit(",")), lit(_CELL_AND_COMMA_PATTERN), 1
    )
    return when(record.contains('"'), transform(cells, unquote)).otherwise(
        split(record, ",")
    )

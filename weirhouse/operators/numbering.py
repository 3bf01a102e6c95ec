"""Assign global row numbers without shuffling all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    shiftleft,
    shiftright,
    zeroifnull,
)

from weirhouse.sources.scratch import stage
from weirhouse.sources.tables import create_local_dataframe

# monotonically_increasing_id stores the row index within a partition in this many low bits.
_POSITION_BITS = 33
_FILE_SIZE_BITS = 42


def number_in_order(
    df: DataFrame, order: Sequence[str], output_col: str, after: int = 0
) -> DataFrame:
    """Prepend ``output_col`` with consecutive row numbers from ``after + 1`` in ascending ``order``, nulls last.

    Rows are range-partitioned, which also splits dense value ranges, and staged with their position in
    the partition. Staging fixes the sampled range boundaries, so the numbers are stable across
    repeated reads and executor failures.
    """
    sorted_df = df.orderBy(*[asc_nulls_last(column) for column in order])
    staged_df, metrics = stage(
        sorted_df.withColumn("_place", monotonically_increasing_id()),
        last=F.max("_place"),
    )
    has_gaps = metrics["rows"] > 0 and metrics["last"] >= metrics["rows"]
    index = _global_row_index(staged_df) if has_gaps else col("_place")
    return staged_df.select((index + (after + 1)).alias(output_col), *df.columns)


def _global_row_index(staged_df: DataFrame) -> Column:
    """Return each row's zero-based index across all partitions, collecting only one count per partition."""
    partition_id = shiftright("_place", _POSITION_BITS).cast("int")
    row_counts = dict(staged_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts))), initial=0
    )
    partition_offsets = from_json(lit(str(list(offsets))), "array<bigint>")
    return partition_offsets[partition_id] + _index_in_partition(col("_place"))


def number_stored_rows(df: DataFrame, output_col: str) -> DataFrame:
    """Prepend ``output_col`` with row numbers starting at 1. ``df`` must be an unfiltered Parquet table.

    Each number is the row's position in its file plus the row count of the preceding files. This avoids
    sorting or copying the table, and collects only one count per file.
    """
    indexed_df = df.select(
        "*",
        col("_metadata.file_path").alias("_file"),
        col("_metadata.row_index").alias("_row"),
    )
    row_counts = dict(sorted(indexed_df.groupBy("_file").count().collect()))
    offsets = zip(row_counts, accumulate(row_counts.values(), initial=1))
    offsets_df = create_local_dataframe(
        df.sparkSession, offsets, "_file string, _first bigint"
    )
    return indexed_df.join(offsets_df, "_file").select(
        (col("_first") + col("_row")).alias(output_col), *df.columns
    )


def position_in_files() -> Column:
    """Return a 1-based position, with gaps, ordered by part file and then by record within each text file.

    When a file is split across tasks, each task counts from the starting byte offset of its split.
    """
    part_number = zeroifnull(
        regexp_extract("_metadata.file_name", r"\Apart-([0-9]+)", 1).try_cast("bigint")
    )
    split_offset = shiftleft(part_number, _FILE_SIZE_BITS) + col(
        "_metadata.file_block_start"
    )
    return split_offset + _index_in_partition(monotonically_increasing_id()) + 1


def _index_in_partition(monotonic_id: Column) -> Column:
    return monotonic_id.bitwiseAND((1 << _POSITION_BITS) - 1)

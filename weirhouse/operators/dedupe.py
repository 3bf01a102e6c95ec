"""Deduplicate rows by key, using an explicit sort order to choose which row to keep."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, xxhash64

from weirhouse.operators.key_filter import MIN_BITS_PER_KEY, KeyFilter
from weirhouse.sources.scratch import stage

# Deduplication strategy: ``first_per_key`` or ``first_in_place``.
KeepFirst = Callable[[DataFrame, Sequence[str], Sequence[Column | str]], DataFrame]


def top_n_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, ranked from 1 in ``rank_col``. Null is treated as a regular key value.

    Spark applies a limit on ``row_number`` both before and after the shuffle. Each input task
    therefore shuffles at most ``n`` rows per key, regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn(rank_col, row_number).where(col(rank_col) <= n)


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key according to ``order``."""
    return top_n_per_key(rows, key, order, 1, "_rank").drop("_rank")


def first_in_place(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate like ``first_per_key``, but shuffle only the keys and the rows that may be duplicates.

    Intended for wide, materialized tables: keys are counted eagerly, and the input is then scanned twice.
    If there are too few partitions to use most cores, all rows are shuffled to improve downstream parallelism.
    """
    spark = rows.sparkSession
    if rows.rdd.getNumPartitions() <= max(
        1, spark.sparkContext.defaultParallelism // 2
    ):
        return first_per_key(rows, key, order)
    duplicate_keys, metrics = stage(
        rows.groupBy(*key)
        .agg(count("*").alias("_rows"))
        .where("_rows > 1")
        .select(*key)
    )
    if not metrics["rows"]:
        return rows
    key_hash = xxhash64(*key)
    is_candidate = KeyFilter.of(
        duplicate_keys, key_hash, metrics["rows"], MIN_BITS_PER_KEY
    ).might_hold(spark, key_hash)
    return rows.where(~is_candidate).unionByName(
        first_per_key(rows.where(is_candidate), key, order)
    )


def last_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    keep_first: KeepFirst = first_per_key,
) -> DataFrame:
    """Return the last row for each key according to ``order``."""
    return keep_first(rows, key, [desc(name) for name in order])

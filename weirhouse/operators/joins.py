"""Joins for tables of any size with potentially skewed join keys.

Nothing here forces a broadcast. Spark broadcasts a side only when its size is under the session's
threshold, and shuffles otherwise.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, expr, lit, xxhash64

from weirhouse.operators.key_filter import MIN_BITS_PER_KEY, KeyFilter
from weirhouse.sources.scratch import stage


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, *key: str, how: str = "left"
) -> DataFrame:
    """Equi-join ``lookup_df`` to ``df`` in a way that lets Spark split skewed partitions.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle and
    no downstream step relies on the join's partitioning. Next to a deduplication or aggregation on the same
    key, a hot key would therefore end up in one task. Wrapping the key in ``greatest(key, key)`` preserves
    its value but hides its partitioning from the planner, at no cost to a broadcast join.
    """
    wrapped_keys = {name: expr(f"greatest(`{name}`, `{name}`)") for name in key}
    return df.join(lookup_df.withColumns(wrapped_keys), list(key), how).withColumns(
        wrapped_keys
    )


def prunable_lookup_join(
    df: DataFrame, aggregated_df: DataFrame, key: str
) -> DataFrame:
    """Left join a ``groupBy(key)`` result, letting Spark prune the join if none of its columns are used.

    The optimizer must see that the key is unique, so unlike ``lookup_join`` this uses a rebalance hint
    to give the lookup table its own shuffle.
    """
    return df.join(aggregated_df.hint("rebalance"), key, "left")


def bloom_prefilter(df: DataFrame, lookup_df: DataFrame, *key: str) -> DataFrame:
    """Keep rows whose key is in ``lookup_df``, plus some false positives, to reduce an inner join's shuffle.

    The Bloom filter is built eagerly. Key columns must have the same types on both sides.
    """
    key_hash = xxhash64(*key)
    bloom_filter = KeyFilter.of(
        lookup_df, key_hash, lookup_df.count(), MIN_BITS_PER_KEY
    )
    return df.where(bloom_filter.might_hold(df.sparkSession, key_hash))


def filter_new_rows(incoming: DataFrame, existing: DataFrame, *key: str) -> DataFrame:
    """Return the incoming rows whose key is not in ``existing``.

    An anti join can only broadcast the existing side, which grows without bound. Semi-joining that side to
    the incoming keys first means that a small batch scans the existing keys but never shuffles them.
    """
    matched_keys = existing.select(*key).join(
        incoming.select(*key).distinct(), list(key), "left_semi"
    )
    return lookup_join(incoming, matched_keys, *key, how="left_anti")


def filter_new_rows_bulk(
    incoming: DataFrame, existing: DataFrame, *key: str
) -> DataFrame:
    """Like ``filter_new_rows``, for a large batch that overlaps heavily with ``existing`` and has no null keys.

    Only the keys are compared, eagerly. Full rows are shuffled only for new keys and Bloom filter false positives.
    """
    keys = incoming.select(*key, lit(True).alias("_is_new")).union(
        existing.select(*key, lit(False))
    )
    new_keys, metrics = stage(
        keys.groupBy(*key)
        .agg(bool_and("_is_new").alias("_is_new"))
        .where("_is_new")
        .select(*key)
    )
    if not metrics["rows"]:
        return incoming.limit(0)
    key_hash = xxhash64(*key)
    bloom_filter = KeyFilter.of(new_keys, key_hash, metrics["rows"], MIN_BITS_PER_KEY)
    return incoming.where(
        bloom_filter.might_hold(incoming.sparkSession, key_hash)
    ).join(new_keys, list(key), "left_semi")

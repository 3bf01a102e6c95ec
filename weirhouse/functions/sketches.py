"""Approximate distinct counts using mergeable HyperLogLog sketches, which avoid shuffling the values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
    xxhash64,
)

# 2**14 buckets give a standard error of 0.8% in 16 KiB.
_BUCKET_BITS = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values into an HLL sketch. Values are hashed first because sketches ignore ''."""
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _BUCKET_BITS)


def distinct_estimate(value: Column) -> Column:
    """Aggregate non-null values into an approximate distinct count."""
    return hll_sketch_estimate(distinct_sketch(value))


def merged_estimate(sketch_col: str) -> Column:
    """Merge a column of sketches and return the approximate distinct count, or 0 if there are none."""
    return hll_sketch_estimate(hll_union_agg(sketch_col, True))

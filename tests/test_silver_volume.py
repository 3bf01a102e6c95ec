"""Tests for silver at scale: deduplication that shuffles only duplicate keys, and compact storage of large tables."""

from pathlib import Path

from tests.support import collect_sorted_tuples
from weirhouse.operators.dedupe import first_in_place, first_per_key
from weirhouse.silver.exports import EXPORTS
from weirhouse.sources.lake import Layer


def make_partitioned_range(spark, row_count):
    return spark.range(
        row_count, numPartitions=2 * spark.sparkContext.defaultParallelism
    )


def make_partitioned_export(spark, name, row_count, **overrides):
    """Build an export whose columns default to the row number, with ``overrides`` as SQL expressions over ``id``."""
    columns = [
        f"string({overrides.get(column, 'id')}) AS {column}"
        for column in EXPORTS[name].columns
    ]
    return make_partitioned_range(spark, row_count).selectExpr("id AS row_no", *columns)


def test_in_place_deduplication_matches_first_per_key(spark):
    key_expr = (
        "CASE WHEN id % 50 = 0 THEN NULL WHEN id % 7 = 0 THEN 1 ELSE id % 2900 END AS k"
    )
    df = make_partitioned_range(spark, 3000).selectExpr(
        key_expr, "id % 2 AS j", "-id AS n"
    )
    for key_columns in (["k"], ["k", "j"], ["n"]):
        assert collect_sorted_tuples(
            first_in_place(df, key_columns, ["n"])
        ) == collect_sorted_tuples(first_per_key(df, key_columns, ["n"]))


def test_sales_files_are_smaller_than_default_parquet(spark, tmp_path):
    df = spark.range(50_000, numPartitions=1).selectExpr(
        "id", "string(id) AS sales_line_id"
    )
    layer = Layer(spark, str(tmp_path))
    layer.write("sales", df)
    df.write.parquet(layer.path("plain"))
    optimized_size, default_size = (
        next(Path(layer.path(name)).glob("part-*")).stat().st_size
        for name in ("sales", "plain")
    )
    assert optimized_size < default_size / 2 and collect_sorted_tuples(
        layer["sales"]
    ) == collect_sorted_tuples(df)

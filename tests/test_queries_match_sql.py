"""Tests that each Spark query returns exactly the rows of the same-named DuckDB reference query, if one exists."""

import inspect
from importlib import import_module

import pytest

from tests.support import assert_same_rows, run_duckdb_query
from weirhouse.check_sql import build_check_sql, find_sql_files

PACKAGES = (
    "ingest",
    "silver",
    "invoicing",
    "gold",
    "model",
    "warehouse",
    "quality",
    "reports",
)
QUERIES = {
    name: query
    for package in PACKAGES
    for name, query in inspect.getmembers(
        import_module(f"weirhouse.{package}.queries"), inspect.isfunction
    )
    if name in find_sql_files() and query.__module__.endswith(".queries")
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_same_rows(
        QUERIES[name](spark, data_dir),
        run_duckdb_query(build_check_sql(name), data_dir),
    )


@pytest.mark.parametrize(
    "name",
    ["fact_sales", "fact_sentiment", "fact_inventory", "product_identity_groups"],
)
def test_query_matches_reference_sql_with_many_partitions_and_no_broadcasts(
    spark, data_dir, as_if_large, name
):
    assert_same_rows(
        QUERIES[name](spark, data_dir),
        run_duckdb_query(build_check_sql(name), data_dir),
    )


@pytest.mark.parametrize("name", ["silver_sales_lines", "invoice_print_lines"])
def test_query_matches_reference_sql_without_ansi_mode(spark, data_dir, settings, name):
    settings({"spark.sql.ansi.enabled": "false"})
    assert_same_rows(
        QUERIES[name](spark, data_dir),
        run_duckdb_query(build_check_sql(name), data_dir),
    )

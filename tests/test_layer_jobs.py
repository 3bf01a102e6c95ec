"""Tests for input validation and batch window resolution in the layer jobs."""

import json
from datetime import date

import pytest
from tests.support import export, collect_sorted_tuples
from weirhouse.errors import MissingInputError
from weirhouse.gold.window import BatchWindow, SalesPeriod, WindowRequest
from weirhouse.silver.exports import clean_export
from weirhouse.sources.lake import Lake
from weirhouse.sources.tables import DerivedTables

INVOICE_LINE = "Oar ZZ-1 1 $1.00 - $1.00"


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path))


def exclude_tables(tables, *excluded_names):
    return DerivedTables(
        [name for name in tables if name not in excluded_names], tables.__getitem__
    )


def test_clean_export_normalizes_headers_and_allows_missing_optional_columns(spark):
    raw_df = export(spark, "id Group", ("7.0", "North")).withColumnRenamed(
        "id", " TerritoryID "
    )
    assert collect_sorted_tuples(clean_export("salesterritory", raw_df)) == [
        (7, None, None, "North", 1)
    ]
    with pytest.raises(MissingInputError, match="costrate"):
        clean_export("location", export(spark, "locationid name"))


def test_batch_windows_read_data_only_for_open_bounds():
    def fail_if_called():
        raise AssertionError

    week_window = WindowRequest("last7", date(2024, 3, 1)).resolve(fail_if_called)
    assert (week_window.start, week_window.label) == (
        date(2024, 2, 24),
        "last7@2024-03-01",
    )
    assert BatchWindow.from_json(week_window.to_json()) == week_window
    period = SalesPeriod(date(2024, 1, 1), date(2025, 1, 1))
    custom_window = WindowRequest("custom", end=date(2024, 2, 1)).resolve(
        lambda: period
    )
    assert custom_window.label == "custom:2024-01-01..2024-02-01"
    for invalid_kwargs in (
        {"preset": "last9"},
        {"preset": "today", "start": date(2024, 1, 1)},
    ):
        with pytest.raises(ValueError):
            WindowRequest(**invalid_kwargs)


@pytest.mark.parametrize(
    "request_",
    [WindowRequest(), WindowRequest("last7"), WindowRequest("full", date(2024, 1, 1))],
)
def test_batch_window_matches_no_rows_without_sales(spark, request_):
    window = request_.resolve(lambda: SalesPeriod(None, None))
    dates_df = spark.sql(
        "SELECT DATE '2024-01-01' AS day, explode(array(20240101, -1)) AS key"
    )
    assert dates_df.where(window.admits("day") | window.admits_key("key")).isEmpty()

"""Tests for physical plans and checkpoint locations, which results on small datasets cannot verify."""

import re
from types import SimpleNamespace

import pytest

from tests.support import get_executed_plan
from weirhouse.errors import MissingInputError
from weirhouse.gold import queries as gold
from weirhouse.session import map_concurrently
from weirhouse.silver.view import silver_tables
from weirhouse.sources.scratch import CHECKPOINT_SETTING, scratch_folder, stage


def get_scanned_columns(plan):
    return set(
        re.findall(
            r"(\w+)#\d+", " ".join(re.findall(r"FileScan parquet \[(.*?)\]", plan))
        )
    )


@pytest.mark.parametrize(
    "query", [gold.fact_sales, gold.fact_sentiment, gold.fact_inventory]
)
def test_fact_plans_avoid_broadcasts_single_partitions_cross_joins_and_python_udfs(
    spark, data_dir, as_if_large, query
):
    plan = get_executed_plan(query(spark, data_dir))
    assert not re.search("Broadcast|SinglePartition|Cartesian|Python", plan)


def test_sales_scan_prunes_unused_columns(spark, data_dir):
    plan = get_executed_plan(
        silver_tables(spark, data_dir)["sales"].select("order_date")
    )
    key_columns = {
        "row_no",
        "salesorderid",
        "salesorderdetailid",
        "source_file",
        "page_no",
    }
    assert get_scanned_columns(plan) == key_columns | {
        "orderdate",
        "onlineorderflag",
        "text",
    }


def test_sentiment_scan_prunes_unused_tweet_text(spark, data_dir):
    plan = get_executed_plan(
        silver_tables(spark, data_dir)["sentiment"].select("sentiment_score")
    )
    assert get_scanned_columns(plan) == {"source_file", "record_no", "id_str", "meta"}


def test_intermediate_tables_are_written_to_shared_checkpoint_dir(spark):
    files = stage(spark.range(1)).table.inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_SETTING) in path for path in files)


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(MissingInputError, match=CHECKPOINT_SETTING):
        scratch_folder(cluster_session, "stage")


def test_map_concurrently_finishes_all_steps_before_raising(spark):
    row_counts = []

    def count_rows(divisor):
        row_counts.append(spark.range(10 // divisor).count())

    with pytest.raises(ZeroDivisionError):
        map_concurrently(count_rows, [0, 1, 2])
    assert sorted(row_counts) == [5, 10]

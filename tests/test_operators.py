"""Tests for the generic operators: correctness against brute-force references and scalability of their plans."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from tests.brute_force import brute_force_components, brute_force_page_rank
from tests.support import get_executed_plan, collect_sorted_tuples
from weirhouse.operators.dedupe import first_per_key, last_per_key, top_n_per_key
from weirhouse.operators.graph import connected_components, page_rank
from weirhouse.operators.joins import lookup_join, filter_new_rows
from weirhouse.operators.key_filter import KeyFilter
from weirhouse.operators.numbering import number_in_order, number_stored_rows
from weirhouse.operators.profile import profile_tables, value_counts
from weirhouse.sources import storage
from weirhouse.sources.scratch import IterationCheckpoints, stage
from weirhouse.sources.tables import create_local_dataframe


def test_deduplication_keeps_one_whole_row_per_key_including_null_keys(spark):
    df = create_local_dataframe(
        spark,
        [(1, 2, "b"), (1, 1, None), (None, 4, "d"), (None, 3, "c")],
        "k int, n int, v string",
    )
    assert collect_sorted_tuples(first_per_key(df, ["k"], ["n"])) == [
        (None, 3, "c"),
        (1, 1, None),
    ]
    assert collect_sorted_tuples(last_per_key(df, ["k"], ["n"])) == [
        (None, 4, "d"),
        (1, 2, "b"),
    ]


def test_top_n_per_key_applies_group_limit_before_shuffle(spark):
    df = spark.range(0, 1000, numPartitions=4).withColumn("k", col("id") % 2)
    pre_shuffle_plan = get_executed_plan(
        top_n_per_key(df, ["k"], ["id"], 31, "rank")
    ).partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_lookup_join_splits_skewed_partitions_between_operations_on_same_key(
    spark, as_if_large, settings
):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 10 > 0, 1, id) AS k", "id"
    )
    lookup_df = first_per_key(
        spark.range(0, 100, numPartitions=2).selectExpr("id % 50 AS k", "id AS v"),
        ["k"],
        ["v"],
    )
    totals_df = (
        lookup_join(skewed_df, lookup_df, "k").groupBy("k").agg(F.sum("v"), F.max("id"))
    )
    assert "skew=true" in get_executed_plan(totals_df)
    assert collect_sorted_tuples(totals_df)[1] == (1, 54_000, 59_999)


def test_filter_new_rows_avoids_shuffling_existing_keys_for_small_batch(
    spark, settings
):
    existing_df = stage(spark.range(0, 200_000, numPartitions=4)).table
    incoming_df = stage(spark.range(199_998, 200_002, numPartitions=1)).table
    settings({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    new_df = filter_new_rows(incoming_df, existing_df, "id")
    assert collect_sorted_tuples(new_df) == [(200_000,), (200_001,)]
    assert any(
        "BroadcastHashJoin" in line and "LeftSemi" in line
        for line in get_executed_plan(new_df).splitlines()
    )


@pytest.mark.parametrize("count", [0, 1, 3000])
def test_row_numbers_follow_code_point_order_across_partitions(
    spark, as_if_large, count
):
    rng = random.Random(count)
    names = {
        "".join(rng.choices("aZ éｚ\N{CANOE}", k=rng.randint(0, 7)))
        for _ in range(count)
    }
    sorted_names = [*sorted(names), None] if count else []
    df = create_local_dataframe(
        spark,
        [(name,) for name in rng.sample(sorted_names, len(sorted_names))],
        "name string",
    )
    numbered_df = number_in_order(df, ["name"], "number", after=10)
    assert collect_sorted_tuples(numbered_df) == list(enumerate(sorted_names, start=11))
    assert "SinglePartition" not in get_executed_plan(numbered_df)


@pytest.mark.parametrize("count", [0, 1000])
def test_stored_rows_are_numbered_without_gaps_or_a_shuffle(spark, count):
    numbered_df = number_stored_rows(
        stage(spark.range(0, count, numPartitions=7)).table, "number"
    )
    assert collect_sorted_tuples(numbered_df, "number") == [
        (number + 1,) for number in range(count)
    ]
    assert "hashpartitioning" not in get_executed_plan(numbered_df)


def test_profiles_count_nulls_and_empty_tables(spark):
    df = create_local_dataframe(spark, [(1, None), (1, 2)], "a int, b int")
    assert collect_sorted_tuples(value_counts(df, ["a", "b"])) == [
        ("a", 1, 2),
        ("b", None, 1),
        ("b", 2, 1),
    ]
    assert collect_sorted_tuples(
        profile_tables({"full": df, "empty": df.where("a = 0")})
    ) == [("empty", 0), ("full", 2)]


def test_connected_components_match_brute_force_for_chain_hub_and_random_edges(spark):
    rng = random.Random(4)
    chain = rng.sample(range(-150, 150), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(1500, spoke) for spoke in range(1000, 1200)],
        (7777, 7777),
    ]
    edges += [(rng.randint(2000, 2200), rng.randint(2000, 2200)) for _ in range(110)]
    components_df = connected_components(
        create_local_dataframe(spark, edges, "a bigint, b bigint")
    )
    assert collect_sorted_tuples(components_df) == brute_force_components(edges)


def test_connected_components_are_empty_without_edges(spark):
    assert (
        collect_sorted_tuples(
            connected_components(
                create_local_dataframe(spark, [], "a bigint, b bigint")
            )
        )
        == []
    )


@pytest.mark.parametrize("link_count, iterations", [(0, 2), (60, 7)])
def test_page_rank_matches_brute_force_with_hub_and_isolated_nodes(
    spark, link_count, iterations
):
    rng = random.Random(5)
    links = {
        (rng.randint(1, 25), rng.choice([0, rng.randint(0, 30)]))
        for _ in range(link_count)
    }
    links_df = create_local_dataframe(spark, links, "source bigint, target bigint")
    scores = dict(
        collect_sorted_tuples(
            page_rank(spark.range(40).toDF("node"), links_df, iterations)
        )
    )
    assert scores == pytest.approx(
        brute_force_page_rank(range(40), links, iterations), rel=1e-10
    )


@pytest.mark.parametrize("count", [0, 5000])
def test_key_filter_has_no_false_negatives_and_few_false_positives(spark, count):
    key_filter = KeyFilter.of(spark.range(count), xxhash64("id"), count)
    matched_df = spark.range(100_000).where(
        key_filter.might_hold(spark, xxhash64("id"))
    )
    assert (
        matched_df.where(col("id") < count).count() == count
        and matched_df.count() < count + 100
    )


def test_only_latest_iteration_checkpoint_is_retained(spark):
    checkpoints = IterationCheckpoints()
    first_df = checkpoints.stage(spark.range(3)).table
    files = first_df.inputFiles()
    assert checkpoints.stage(first_df.where("id > 0")).table.count() == 2
    assert files and not any(storage.exists(spark, file) for file in files)

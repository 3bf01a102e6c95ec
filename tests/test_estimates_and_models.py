"""Test approximate counts against exact counts, classifier accuracy on held-out labels, and clustering quality."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import expr
from tests.support import run_duckdb_query, collect_sorted_tuples
from weirhouse.check_sql import build_check_sql
from weirhouse.learning import queries as learning
from weirhouse.learning.segments import segment_products
from weirhouse.learning.tweet_labels import (
    ASPECT_TASK,
    SENTIMENT_TASK,
    train_and_predict,
    predict,
    train,
)
from weirhouse.quality.queries import raw_column_profile_approx
from weirhouse.reports import queries as reports
from weirhouse.silver.view import silver_tables
from weirhouse.sources.tables import create_local_dataframe

SCORECARD_SCHEMA = (
    "product_key bigint, revenue double, on_hand bigint, avg_sentiment double"
)


@pytest.fixture(scope="module")
def medium_dir(data_root):
    return f"{data_root}/sf0.01"


def assert_estimates(actual_df, exact_rows, num_approx_cols):
    """Assert that the leading columns match exactly and the last ``num_approx_cols`` are within 5% or 2."""
    actual = {
        row[:-num_approx_cols]: row[-num_approx_cols:]
        for row in collect_sorted_tuples(actual_df)
    }
    exact = {
        row[:-num_approx_cols]: row[-num_approx_cols:]
        for row in (tuple(row.values()) for row in exact_rows)
    }
    assert actual.keys() == exact.keys()
    for key, exact_counts in exact.items():
        for estimate, exact_count in zip(actual[key], exact_counts):
            assert abs(estimate - exact_count) <= (
                max(2, 0.05 * exact_count) if exact_count else 0
            ), key


@pytest.mark.parametrize("folder", ["data_dir", "medium_dir"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, folder):
    folder = request.getfixturevalue(folder)
    profile_df = raw_column_profile_approx(spark, folder)
    reach_df = reports.category_reach_approx(spark, folder)
    assert_estimates(
        profile_df,
        run_duckdb_query(build_check_sql("raw_column_profile_exact"), folder),
        1,
    )
    assert_estimates(
        reach_df, run_duckdb_query(build_check_sql("category_reach_exact"), folder), 2
    )


@pytest.mark.parametrize(
    "query, scale, required",
    [
        (learning.tweet_sentiment_model, "sf0.01", 0.65),
        (learning.tweet_sentiment_model, "sf0.1", 0.80),
        (learning.tweet_aspect_model, "sf0.01", 0.55),
        (learning.tweet_aspect_model, "sf0.1", 0.75),
    ],
)
def test_models_meet_required_accuracy_on_held_out_tweets(
    spark, data_root, query, scale, required
):
    predictions = query(spark, f"{data_root}/{scale}").toPandas()
    held_out = predictions[predictions.role == "test"]
    assert (held_out.predicted == held_out.label).mean() >= required
    assert predictions.tweet_id.is_unique and set(predictions.predicted) <= set(
        predictions.label.dropna()
    )
    assert ((predictions.role == "unlabelled") == predictions.label.isna()).all()


def test_held_out_labels_do_not_leak_into_predictions(spark, data_dir, tmp_path):
    tweets_df = silver_tables(spark, data_dir)["sentiment"]
    relabelled_df = tweets_df.withColumn(
        "sentiment", expr("if(event_date < '2025-01-01', sentiment, 'negative')")
    )
    baseline = train_and_predict(tweets_df, SENTIMENT_TASK, str(tmp_path / "honest"))
    retrained = train_and_predict(
        relabelled_df, SENTIMENT_TASK, str(tmp_path / "changed")
    )
    columns = ("tweet_id", "predicted", "confidence")
    assert collect_sorted_tuples(baseline.table, *columns) == collect_sorted_tuples(
        retrained.table, *columns
    )
    assert baseline.table.where("NOT confidence BETWEEN 1 / 3 AND 1").isEmpty()
    assert (
        retrained.metrics["positive"] is None
        and retrained.metrics["all"] == retrained.metrics["negative"]
    )


@pytest.mark.parametrize(
    "examples, expected", [([], "General"), ([("Price", "too dear")], "Price")]
)
def test_model_predicts_with_empty_or_minimal_training_data(
    spark, tmp_path, examples, expected
):
    train(
        create_local_dataframe(spark, examples, "label string, clean_text string"),
        ASPECT_TASK,
        str(tmp_path),
    )
    texts_df = create_local_dataframe(
        spark, [("",), ("never seen",)], "clean_text string"
    )
    assert (
        collect_sorted_tuples(predict(texts_df, str(tmp_path)), "predicted")
        == [(expected,)] * 2
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_are_tight_clusters_of_standardised_features(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    products = sorted(
        run_duckdb_query(build_check_sql("product_scorecard"), folder),
        key=lambda row: row["product_key"],
    )[1:]
    features = np.array(
        [
            [row["revenue"], row["on_hand"], row["avg_sentiment"] or 0]
            for row in products
        ],
        dtype=float,
    )
    features[:, :2] = np.log1p(features[:, :2].clip(0))
    result = np.array(collect_sorted_tuples(learning.product_segments(spark, folder)))
    points = result[:, 1:4]
    segments = result[:, 4].astype(int) - 1
    np.testing.assert_allclose(
        points, (features - features.mean(0)) / features.std(0), atol=1e-9
    )

    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [points[segments == segment_id].mean(0) for segment_id in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == segments).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(points)), segments].sum()
        <= 0.65 * (points**2).sum()
    )


@pytest.mark.parametrize("count", [0, 1, 7])
def test_identical_products_form_one_segment_at_origin(spark, count):
    result = segment_products(
        create_local_dataframe(
            spark, [(key, 0.1, -3, None) for key in range(-1, count)], SCORECARD_SCHEMA
        )
    )
    assert collect_sorted_tuples(result.table) == [
        (key, 0.0, 0.0, 0.0, 1) for key in range(count)
    ]
    assert sum(segment["size"] for segment in result.metrics.values()) == count

"""Test the CNN toxicity classifier: gradients, training behaviour and accuracy on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.samples import EDGE_CASE_ROWS, documents, normalize_rows, random_text
from tests.support import get_executed_plan, read_table_rows, collect_sorted_tuples
from weirhouse.llm import queries
from weirhouse.llm.text_cnn import (
    TextCnn,
    TrainingConfig,
    fit,
    gradients,
    word_features,
)
from weirhouse.llm.toxicity import (
    ShardConfig,
    calibrate,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from weirhouse.llm.words import split_words
from weirhouse.sources.tables import TableFolder, create_local_dataframe

FAST_TRAINING_CONFIG = TrainingConfig(steps=200)


def make_labels_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    """Train a model with "barnacle" as a placeholder toxic word, including edge-case rows and labels."""
    rows = [
        (
            100 + n,
            f"{random_text(100 + n, 40)} {'barnacle' * (n % 3 == 0)} {random_text(5000 + n, 9)}",
        )
        for n in range(90)
    ]
    labels = [(doc_id, int("barnacle" in text)) for doc_id, text in rows]
    labels += [(None, 1), (1, 0), (2, None), (6, 0), (6, 0)]
    docs_df = documents(spark, [*rows, *EDGE_CASE_ROWS]).withColumn(
        "lang", when(col("doc_id") % 2 == 0, "en")
    )
    return train_toxicity_model(
        docs_df, make_labels_df(spark, labels), training=FAST_TRAINING_CONFIG
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(10)
    shapes = [(30, 4), (3, 5, 4), (5,), (5, 3), (1,)]
    network = TextCnn(None, *(rng.normal(0, 0.3, shape) for shape in shapes))
    embedding_indices = rng.integers(1, 30, (12, 2))
    network.embeddings[0] = 0
    active_indices, vector_grads, *dense_grads = gradients(
        network, embedding_indices, 1
    )
    embedding_grads = np.zeros_like(network.embeddings)
    np.add.at(embedding_grads, active_indices, vector_grads[..., None, :])

    def compute_loss():
        return np.logaddexp(0, -network.logit(network.vectors_of(embedding_indices)))

    for weights, gradient in zip(
        [network.embeddings[1:], *network[2:]],
        [embedding_grads[1:], *dense_grads],
        strict=True,
    ):
        perturbation = rng.normal(0, 1e-7, weights.shape)
        loss_before = compute_loss()
        weights += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_wider_filters_learn_word_order():
    texts = [
        f"{random_text(seed, 10)} {('sail you', 'you sail')[seed % 2]} {random_text(5000 + seed, 10)}"
        for seed in range(500)
    ]
    words = split_words(pa.array(texts))
    labels = np.arange(500) % 2
    features = word_features(words.vocabulary)
    encoded_texts = np.split(words.codes, words.bounds[1:-1])
    network = fit(features, encoded_texts[:400], labels[:400])
    logits = np.array(
        [
            network.logit(network.vectors_of(network.rows_of(features[text])))
            for text in encoded_texts[400:]
        ]
    )
    assert np.mean((logits > 0) == labels[400:]) > 0.9


def test_calibrated_threshold_moves_from_prior_as_sample_size_grows():
    logits = np.array([1.0, 5.0])
    labels = np.array([0, 1])
    assert calibrate(logits[:0], labels[:0], -1.0) == pytest.approx(-1.0)
    assert -1 < calibrate(logits, labels, -1.0) < 2
    assert calibrate(np.tile(logits, 500), np.tile(labels, 500), -1.0) == pytest.approx(
        3.0, abs=0.1
    )


def test_classifies_held_out_documents_accurately(spark, corpus_dir, corpus):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(corpus_dir, "labels")
    }
    rows = queries.toxicity_scores(spark, corpus_dir).collect()
    assert len(rows) == len(corpus) and all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    rejection_rates = [
        np.mean(
            [
                r.predicted
                for r in rows
                if r.held_out and true_labels.get(r.doc_id) == label
            ]
        )
        for label in (0, 1)
    ]
    assert rejection_rates[0] < 0.03 and rejection_rates[1] > 0.8


def test_training_is_independent_of_held_out_data_and_row_order(spark, data_root):
    tables = TableFolder(spark, f"{data_root}/sf0.001")
    is_held_out = queries.is_held_out()
    docs_df = tables["documents"]
    labels_df = tables["labels"]
    baseline = queries.train_without_holdout(docs_df, labels_df)
    retrained = queries.train_without_holdout(
        docs_df.withColumn("lang", when(~is_held_out, col("lang"))).repartition(5),
        labels_df.withColumn(
            "toxic", when(is_held_out, 1 - col("toxic")).otherwise(col("toxic"))
        ),
    )
    assert all(
        map(
            np.array_equal,
            [*baseline.network, *baseline[1:]],
            [*retrained.network, *retrained[1:]],
        )
    )


def test_keeps_edge_case_rows_and_detects_toxicity_at_end_of_long_text(spark, model):
    toxic_rows = [(8, f"{random_text(8, 60_000)} BARNACLE!"), (None, "barnacles")]
    docs_df = documents(spark, [*EDGE_CASE_ROWS, *toxic_rows])
    scored_df = score_toxicity(docs_df, model)
    expected = [(doc_id, 0) for doc_id, _ in EDGE_CASE_ROWS] + [(8, 1), (None, 1)]
    assert normalize_rows(
        collect_sorted_tuples(scored_df, "doc_id", "predicted")
    ) == normalize_rows(expected)
    assert (
        collect_sorted_tuples(scored_df.where("doc_id <= 3"), "score") == [(0.0,)] * 3
    )
    assert collect_sorted_tuples(drop_toxic(docs_df, model)) == collect_sorted_tuples(
        documents(spark, EDGE_CASE_ROWS)
    )
    assert (
        "Exchange" not in get_executed_plan(drop_toxic(docs_df, model))
        and get_executed_plan(scored_df).count("ArrowEvalPython") == 1
    )
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "labels, sample",
    [
        ([], ShardConfig()),
        ([(6, 0)], ShardConfig()),
        ([(4, 1)], ShardConfig(bytes_per_label=999)),
    ],
)
def test_model_trained_without_toxic_examples_rejects_nothing(spark, labels, sample):
    docs_df = documents(spark, EDGE_CASE_ROWS).withColumn("lang", lit("en"))
    trained_model = train_toxicity_model(
        docs_df, make_labels_df(spark, labels), sample, FAST_TRAINING_CONFIG
    )
    assert drop_toxic(docs_df, trained_model).count() == len(EDGE_CASE_ROWS)


def test_training_uses_examples_from_multiple_shards(spark):
    # Synthetic data: 12 placeholder toxic words, only some of which appear in any one shard.
    toxic_words = [f"{letter * 4}ug" for letter in "bcdfghjklmnp"]
    rows = [
        (n, f"{random_text(n, 30)} {toxic_words[n % 12] * (n < 120)}")
        for n in range(360)
    ]
    labels_df = make_labels_df(spark, [(n, int(n < 120)) for n in range(360)])
    docs_df = documents(spark, rows).withColumn(
        "lang", when(col("doc_id") >= 340, col("doc_id").cast("string"))
    )
    trained_model = train_toxicity_model(
        docs_df, labels_df, ShardConfig(texts_per_label=20), FAST_TRAINING_CONFIG
    )
    assert len(trained_model.languages) == 21
    unseen_rows = [
        (n, f"{random_text(1000 + n, 30)} {toxic_words[n % 12] * (n < 12)}")
        for n in range(24)
    ]
    scored_df = score_toxicity(documents(spark, unseen_rows), trained_model)
    assert collect_sorted_tuples(scored_df, "doc_id", "predicted") == [
        (n, int(n < 12)) for n in range(24)
    ]

"""Score texts for toxicity with a CNN classifier calibrated per language.

Training runs on the executors and uses every labelled text. Texts are split into shards that fit in a
task's memory; word counts are summed and weight updates are averaged across shards. The model detects
toxicity better in some languages than in others, so each has its own threshold, calibrated on held-out
labelled texts. Scores are shifted so that every language's threshold maps to ``TOXICITY_THRESHOLD``.

A score depends only on the text: the language is predicted from its words.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    desc,
    greatest,
    lag,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from weirhouse.llm.corpus import (
    Batches,
    arrow_schema,
    chunk_ranges,
    limit_arrow_batch_size,
    map_batches,
    sanitize_text,
    select_texts,
)
from weirhouse.llm.text_cnn import (
    TextCnn,
    TrainingConfig,
    train_round,
    feature_counts,
    initialize_model,
    sigmoid,
    wilson_lower_bound,
    word_features,
)
from weirhouse.llm.words import is_letter_or_mark, split_words
from weirhouse.operators.dedupe import last_per_key
from weirhouse.operators.joins import lookup_join
from weirhouse.operators.key_filter import MIN_BITS_PER_KEY, KeyFilter
from weirhouse.sources import storage
from weirhouse.sources.scratch import scratch_folder, stage
from weirhouse.sources.tables import ObservedTable, union_by_name

TOXICITY_THRESHOLD = 0.7

_LANGUAGE_BUCKETS = 1 << 14
# Number of misclassified texts needed to shift a threshold by one logit.
_THRESHOLD_PRIOR_WEIGHT = 0.5
# Bin width and maximum absolute value of the logit histogram used to calibrate thresholds.
_LOGIT_BIN, _LOGIT_REACH = 0.01, 32
# Weight deltas are quantized to multiples of this value so their sum is independent of task order.
_WEIGHT_UNIT = 2.0**-16
_WEIGHTS_PER_ROW = 8


class ShardConfig(NamedTuple):
    """Target texts and bytes per label in each training shard, and the maximum number of languages.

    Enough shards are created to hold every labelled text, and a task processes one at a time. One in
    every ``calibration_every`` texts is held out from training to calibrate the thresholds.
    """

    texts_per_label: int = 4000
    bytes_per_label: int = 4 << 20
    languages: int = 64
    calibration_every: int = 6


class ToxicityModel(NamedTuple):
    """The trained network, with a word frequency profile and a logit threshold for each language."""

    network: TextCnn
    languages: list[str]
    profiles: np.ndarray
    thresholds: np.ndarray


class _Examples(NamedTuple):
    """Labelled texts, each encoded as word indices into ``features``."""

    features: np.ndarray
    texts: list[np.ndarray]
    toxic: np.ndarray
    langs: np.ndarray


class _ShardedExamples(NamedTuple):
    """A materialized table of examples in ``count`` shards, with each shard's rows stored contiguously."""

    table: DataFrame
    count: int
    calibration_every: int

    def map(
        self,
        func: Callable[[_Examples], Iterable[Sequence]],
        schema: str,
        calibrating: bool,
    ) -> DataFrame:
        """Apply ``func`` to each shard's calibration or training split. ``func`` must yield sequences of columns."""
        output_schema = arrow_schema(schema)
        holdout_interval = self.calibration_every

        def process_partition(batches: Batches) -> Batches:
            for shard in _iter_shards(batches):
                shard = shard.sort_by(
                    [(name, "ascending") for name in ("toxic", "lang", "text_hash")]
                )
                shard = shard.filter(
                    (np.arange(len(shard)) % holdout_interval == holdout_interval - 1)
                    == calibrating
                )
                if len(shard):
                    for columns in func(_encode_examples(shard)):
                        yield pa.record_batch(
                            list(columns), names=output_schema.names
                        ).cast(output_schema)
                pa.default_memory_pool().release_unused()

        return map_batches(self.table, process_partition, schema)


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    shard_config: ShardConfig = ShardConfig(),
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on the documents (``doc_id``, ``text``, ``lang``) that have a ``toxic`` value of 0 or 1 in ``labels``.

    Identical texts are deduplicated into one example, which is toxic if any copy is. Null ids and labels are
    ignored, and a null ``lang`` is treated as a separate language. Without toxic examples the model rejects nothing.
    """
    spark = documents.sparkSession
    examples = _distinct_examples(documents, labels)
    language_counts = (
        examples.table.groupBy("lang").count().orderBy(desc("count"), "lang")
    )
    languages = [row.lang for row in language_counts.take(shard_config.languages)] or [
        ""
    ]
    base_rate = examples.metrics["texts_1"] / max(examples.metrics["rows"], 1)

    scratch_dir = scratch_folder(spark, "examples")
    shards = _shard_examples(documents, examples, shard_config, scratch_dir)
    counts = stage(_word_counts(shards, languages)).table
    network = _initialize_network(counts, base_rate, training)
    profiles = _language_profiles(counts, len(languages))
    num_rounds = min(shards.count, training.merges)
    for round_index in range(num_rounds):
        network = _train_distributed_round(
            network, shards, training, round_index, num_rounds
        )
    thresholds = _calibrate_thresholds(network, profiles, shards)
    storage.remove_folder(spark, scratch_dir, with_content=True)
    return ToxicityModel(network, languages, profiles, thresholds)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if ``score >= TOXICITY_THRESHOLD``, else 0).

    Long texts are not truncated. Texts with no words, including null and empty ones, score 0. Rows are
    scored independently regardless of their id, and empty input returns an empty DataFrame.
    """
    scored_df = documents.select(
        col("doc_id").cast("long"),
        _score_column(documents.sparkSession, model).alias("score"),
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the documents scoring below ``TOXICITY_THRESHOLD``, preserving all columns. Requires no shuffle."""
    return documents.where(
        _score_column(documents.sparkSession, model) < TOXICITY_THRESHOLD
    )


def calibrate(
    logits: np.ndarray, labels: np.ndarray, prior: float, counts: np.ndarray | int = 1
) -> float:
    """Estimate the logit at which a text is 50% likely to be toxic. With few examples it stays near ``prior``.

    ``counts`` weights each entry by the number of texts it represents.
    """
    candidates = prior + np.linspace(-8, 8, 161)
    margins = (logits - candidates[:, None]) * (2 * labels - 1)
    losses = (counts * np.logaddexp(0, -margins)).sum(
        axis=1
    ) + _THRESHOLD_PRIOR_WEIGHT * (candidates - prior) ** 2 / 2
    return float(candidates[losses.argmin()])


def _score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    # Model size depends only on its configuration and is under 10 MB with the defaults.
    broadcast_model = spark.sparkContext.broadcast(
        (tuple(model.network), model.profiles, model.thresholds)
    )

    def score(texts: pa.Array) -> pa.Array:
        weights, profiles, thresholds = broadcast_model.value
        network, margins = TextCnn(*weights), []
        for features, encoded_texts in _featurize_chunks(texts):
            vectors = network.vectors_of(network.rows_of(features))
            buckets = _word_buckets(features)
            for word_indices in encoded_texts:
                logit = (
                    network.logit(vectors.take(word_indices, axis=0))
                    if len(word_indices)
                    else -np.inf
                )
                margins.append(
                    logit
                    - thresholds[_predict_language(profiles, buckets[word_indices])]
                )
        return pa.array(
            sigmoid(
                np.array(margins)
                + np.log(TOXICITY_THRESHOLD / (1 - TOXICITY_THRESHOLD))
            )
        )

    limit_arrow_batch_size(spark)
    return arrow_udf(score, "double")(sanitize_text())


def _is_word_char(character: str) -> bool:
    return is_letter_or_mark(character) or character.isdigit()


def _featurize_chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """For each chunk, yield the features of its distinct words and its texts encoded as indices into them."""
    for rows in chunk_ranges(texts):
        words = split_words(texts[rows], _is_word_char)
        yield word_features(words.vocabulary), np.split(words.codes, words.bounds[1:-1])


def _encode_examples(examples: pa.Table) -> _Examples:
    features = [word_features(pa.array([], pa.string()))]
    texts = []
    for chunk_features, chunk_texts in _featurize_chunks(
        examples["text"].combine_chunks()
    ):
        offset = sum(map(len, features))
        texts.extend(word_indices + offset for word_indices in chunk_texts)
        features.append(chunk_features)
    return _Examples(
        np.concatenate(features),
        texts,
        examples["toxic"].to_numpy(),
        examples["lang"].to_numpy(),
    )


def _word_buckets(features: np.ndarray) -> np.ndarray:
    return features[:, 0].view(np.int64) & (_LANGUAGE_BUCKETS - 1)


def _predict_language(profiles: np.ndarray, buckets: np.ndarray) -> int:
    return profiles.take(buckets, axis=1).sum(axis=1).argmax()


def _with_hash_and_size(texts: DataFrame) -> DataFrame:
    return texts.withColumns(
        {"text_hash": xxhash64("text"), "size": octet_length("text")}
    )


def _distinct_examples(documents: DataFrame, labels: DataFrame) -> ObservedTable:
    """Stage each distinct labelled text's hash, size, ``lang``, ``toxic`` and lowest ``doc_id``, with per-label text and byte totals."""
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("int")
    ).where("toxic IN (0, 1)")
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labelled_df = lookup_join(
        _with_hash_and_size(
            select_texts(documents, sanitize_text("lang").alias("lang"))
        ),
        valid_labels,
        "doc_id",
        how="inner",
    )
    examples = labelled_df.groupBy("text_hash", "size").agg(
        F.min("doc_id").alias("doc_id"),
        F.min("lang").alias("lang"),
        F.max("toxic").alias("toxic"),
    )
    metrics = {}
    for label in (0, 1):
        size = when(col("toxic") == label, col("size"))
        metrics |= {f"texts_{label}": F.count(size), f"bytes_{label}": F.sum(size)}
    return stage(examples, **metrics)


def _shard_examples(
    documents: DataFrame,
    examples: ObservedTable,
    shard_config: ShardConfig,
    output_dir: str,
) -> _ShardedExamples:
    """Hash-partition the examples into shards and write them to Parquet with their texts.

    Each text is shuffled only once: sorting within its shard places it directly after its label row.
    """
    spark, (labelled_df, metrics) = documents.sparkSession, examples
    max_per_label = {
        unit: max(metrics[f"{unit}_{label}"] or 0 for label in (0, 1))
        for unit in ("texts", "bytes")
    }
    num_shards = math.ceil(
        max(
            1,
            max_per_label["texts"] / shard_config.texts_per_label,
            max_per_label["bytes"] / shard_config.bytes_per_label,
        )
    )
    num_shards = min(num_shards, max(metrics["rows"], 1))

    doc_id_filter = KeyFilter.of(
        labelled_df, xxhash64("doc_id"), metrics["rows"], MIN_BITS_PER_KEY
    )
    texts = _with_hash_and_size(
        select_texts(documents).where(
            doc_id_filter.might_hold(spark, xxhash64("doc_id"))
        )
    )
    sharded_df = union_by_name([labelled_df, texts]).withColumn(
        "sample", pmod(xxhash64("doc_id", "text_hash"), lit(num_shards))
    )
    label_first_window = Window.partitionBy("sample").orderBy(
        "text_hash", "size", asc_nulls_last("toxic")
    )
    paired_df = sharded_df.withColumns(
        {name: lag(name).over(label_first_window) for name in ("toxic", "lang")}
    )
    output_df = paired_df.where(col("toxic").isNotNull()).select(
        "sample", "text_hash", "toxic", "lang", "text"
    )
    output_df.write.parquet(output_dir, compression="zstd")
    return _ShardedExamples(
        spark.read.schema(output_df.schema).parquet(output_dir),
        num_shards,
        shard_config.calibration_every,
    )


def _iter_shards(batches: Batches) -> Iterator[pa.Table]:
    def split_by_shard(batch: pa.RecordBatch) -> Batches:
        starts = np.flatnonzero(
            np.diff(batch["sample"].to_numpy(), prepend=-1)
        ).tolist()
        return (batch[start:end] for start, end in pairwise([*starts, len(batch)]))

    for _, shard_batches in groupby(
        (segment for batch in batches for segment in split_by_shard(batch)),
        lambda segment: segment["sample"][0].as_py(),
    ):
        yield pa.Table.from_batches(shard_batches)


def _word_counts(shards: _ShardedExamples, languages: list[str]) -> DataFrame:
    """Count words per ``language`` and bucket. Rows with a null ``language`` hold each feature's document frequencies."""

    def count_shard(examples: _Examples) -> Iterator[Sequence]:
        features, positive_counts, total_counts = feature_counts(
            examples.features, examples.texts, examples.toxic
        )
        yield pa.nulls(len(features)), features.view(
            np.int64
        ), positive_counts, total_counts
        buckets = _word_buckets(examples.features)
        bucket_counts = np.zeros((len(languages), _LANGUAGE_BUCKETS), np.int64)
        for text, lang in zip(examples.texts, examples.langs):
            if lang in languages:
                np.add.at(bucket_counts[languages.index(lang)], buckets[text], 1)
        language, bucket = np.nonzero(bucket_counts)
        yield language, bucket, pa.nulls(len(bucket)), bucket_counts[language, bucket]

    counts = shards.map(
        count_shard,
        "language int, feature bigint, positives bigint, total bigint",
        calibrating=False,
    )
    return counts.groupBy("language", "feature").agg(
        *[F.sum(name).alias(name) for name in ("positives", "total")]
    )


def _initialize_network(
    counts: DataFrame, base_rate: float, training: TrainingConfig
) -> TextCnn:
    """Initialize the network, collecting only the top-ranked feature of each embedding bucket to the driver."""
    num_buckets = training.buckets - 1
    feature = col("feature")
    unsigned_remainder = (
        pmod(feature, lit(num_buckets))
        + when(feature < 0, 2**64 % num_buckets).otherwise(0)
    ) % num_buckets
    association = greatest(
        wilson_lower_bound(col("positives"), col("total")), lit(base_rate)
    )
    frequent_df = counts.where(
        col("language").isNull() & (col("total") >= training.min_texts)
    )
    candidates_df = frequent_df.withColumns(
        {"place": unsigned_remainder, "telling": association}
    )
    selected_df = last_per_key(
        candidates_df, ["place"], ["telling", "total", "feature"]
    ).select("feature", "positives", "total")
    features, positive_counts, total_counts = (
        column.to_numpy() for column in selected_df.toArrow().sort_by("feature").columns
    )
    return initialize_model(
        features.view(np.uint64), positive_counts, total_counts, base_rate, training
    )


def _language_profiles(counts: DataFrame, num_languages: int) -> np.ndarray:
    """Compute the log frequency of each word bucket per language."""
    language_word_counts = counts.where(col("language").isNotNull()).select(
        "language", "feature", "total"
    )
    language, bucket, total = (
        column.to_numpy() for column in language_word_counts.toArrow().columns
    )
    bucket_counts = np.zeros((num_languages, _LANGUAGE_BUCKETS), np.float32)
    bucket_counts[language, bucket] = total
    return np.log(
        bucket_counts / np.maximum(bucket_counts.sum(axis=1, keepdims=True), 1)
        + 0.5 / _LANGUAGE_BUCKETS
    )


def _train_distributed_round(
    network: TextCnn,
    shards: _ShardedExamples,
    training: TrainingConfig,
    round_index: int,
    num_rounds: int,
) -> TextCnn:
    """Train on each of this round's shards independently and apply the mean weight delta."""
    broadcast_weights = shards.table.sparkSession.sparkContext.broadcast(tuple(network))

    def compute_deltas(examples: _Examples) -> Iterator[Sequence]:
        initial_model = TextCnn(*broadcast_weights.value)
        trained_model = train_round(
            initial_model,
            examples.features,
            examples.texts,
            examples.toxic,
            training,
            round_index,
            num_rounds,
        )
        quantized_deltas = np.rint(
            (_pack_weights(trained_model) - _pack_weights(initial_model)) / _WEIGHT_UNIT
        )
        # Always emit row 0 so that its count gives the number of contributing shards.
        rows = np.union1d([0], np.flatnonzero(quantized_deltas.any(axis=1)))
        yield rows, *quantized_deltas[rows].T.astype(np.int64)

    weight_columns = [f"weight_{index}" for index in range(_WEIGHTS_PER_ROW)]
    round_shards = shards._replace(
        table=shards.table.where(col("sample") % num_rounds == round_index)
    )
    deltas_df = round_shards.map(
        compute_deltas,
        ", ".join(f"{name} bigint" for name in ["place", *weight_columns]),
        calibrating=False,
    )
    aggregated = (
        deltas_df.groupBy("place")
        .agg(F.count("*"), *map(F.sum, weight_columns))
        .toArrow()
    )
    broadcast_weights.destroy()

    rows, shard_counts, *delta_sums = (
        column.to_numpy() for column in aggregated.columns
    )
    weights = _pack_weights(network)
    for index, delta_sum in enumerate(delta_sums):
        weights[rows, index] += delta_sum * _WEIGHT_UNIT / shard_counts.max(initial=1)
    parts = np.split(weights.ravel(), np.cumsum([array.size for array in network[1:]]))
    return TextCnn(
        network.owners,
        *(part.reshape(array.shape) for part, array in zip(parts, network[1:])),
    )


def _pack_weights(network: TextCnn) -> np.ndarray:
    """Copy all trainable weights into a single zero-padded matrix."""
    padding = np.zeros(
        -sum(array.size for array in network[1:]) % _WEIGHTS_PER_ROW, np.float32
    )
    return np.concatenate([*network[1:], padding], axis=None).reshape(
        -1, _WEIGHTS_PER_ROW
    )


def _calibrate_thresholds(
    network: TextCnn, profiles: np.ndarray, shards: _ShardedExamples
) -> np.ndarray:
    """Calibrate each language's threshold from the logits of all held-out texts."""
    broadcast_model = shards.table.sparkSession.sparkContext.broadcast(
        (tuple(network), profiles)
    )

    def score_shard(examples: _Examples) -> Iterator[Sequence]:
        weights, profiles = broadcast_model.value
        network = TextCnn(*weights)
        buckets = _word_buckets(examples.features)
        vectors = network.vectors_of(network.rows_of(examples.features))
        logits = np.clip(
            [network.logit(vectors[text]) for text in examples.texts],
            -_LOGIT_REACH,
            _LOGIT_REACH,
        )
        predicted_languages = np.array(
            [_predict_language(profiles, buckets[text]) for text in examples.texts]
        )
        yield predicted_languages, examples.toxic, np.rint(logits / _LOGIT_BIN).astype(
            np.int32
        )

    scored_df = shards.map(
        score_shard, "language int, toxic int, bin int", calibrating=True
    )
    histogram = scored_df.groupBy(*scored_df.columns).count().toArrow()
    broadcast_model.destroy()
    sorted_histogram = histogram.sort_by(
        [(name, "ascending") for name in scored_df.columns]
    )
    predicted_languages, labels, bins, counts = (
        column.to_numpy() for column in sorted_histogram.columns
    )

    def fit_threshold(mask: np.ndarray, prior: float) -> float:
        pairs, pair_indices = np.unique(
            np.stack([bins[mask], labels[mask]]), axis=1, return_inverse=True
        )
        return calibrate(
            pairs[0] * _LOGIT_BIN,
            pairs[1],
            prior,
            np.bincount(pair_indices.ravel(), counts[mask]),
        )

    global_threshold = fit_threshold(predicted_languages >= 0, 0.0)
    return np.array(
        [
            fit_threshold(predicted_languages == language, global_threshold)
            for language in range(len(profiles))
        ]
    )

"""A small word-level CNN text classifier based on Kim (2014), implemented in NumPy.

Each word vector is the sum of the hashed embeddings of the word and its prefixes, so the model
generalizes to word forms not seen in training. Convolution filters of several widths are applied to the
vectors. K-max pooling keeps each filter's top activations, so a passage contributes equally regardless
of text length, and a logistic output layer combines them.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from weirhouse.llm.words import hash_strings

STEM_LENGTHS = (4, 5, 7)

# Embedding row 0 is always zero. It is used for padding and out-of-vocabulary features.
_PADDING_INDEX = 0
_WORDS_PER_BATCH = 1 << 14


class TrainingConfig(NamedTuple):
    """Network architecture and training hyperparameters."""

    buckets: int = 1 << 17
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    pooled: int = 3
    # Minimum number of steps; increased when needed to cover every text.
    steps: int = 600
    batch: int = 16
    learning_rate: float = 0.01
    feature_dropout: float = 0.05
    # Fraction of words masked in positive texts, so the model learns that one predictive word is enough.
    word_dropout: float = 0.2
    # Minimum document frequency for a feature to get an embedding; two texts are often just near-duplicates.
    min_texts: int = 3
    seed: int = 0
    # Number of times weights are averaged across parallel training tasks.
    merges: int = 4


def word_features(vocabulary: pa.Array) -> np.ndarray:
    """Return one row per word with the hashes of the lowercased word and its stems."""
    lowercased = pc.utf8_lower(vocabulary)
    columns = [hash_strings(lowercased)]
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(lowercased, 0, length).dictionary_encode()
        columns.append(hash_strings(stems.dictionary, length)[stems.indices.to_numpy()])
    return np.stack(columns, axis=1)


class TextCnn(NamedTuple):
    """Model weights. ``owners`` stores the feature hash of each embedding row to detect collisions: with max
    pooling, one benign word colliding with a predictive one would determine the score of the whole text.
    """

    owners: np.ndarray
    embeddings: np.ndarray
    kernels: np.ndarray
    filter_biases: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def rows_of(self, features: np.ndarray) -> np.ndarray:
        """Return the embedding row index of each feature, or the padding index if it has none."""
        rows = _feature_buckets(features, len(self.owners))
        return np.where(self.owners[rows] == features, rows, _PADDING_INDEX)

    def vectors_of(self, rows: np.ndarray) -> np.ndarray:
        """Return each word's vector by summing the embedding rows of its features."""
        return sum(self.embeddings.take(column, axis=0) for column in rows.T)

    def logit(self, vectors: np.ndarray) -> float:
        """Compute the logit of one text from all of its word vectors."""
        padded = self.pad(vectors)
        top_k = self.output.shape[1]
        overlap = len(self.kernels) - 1
        top_activations = np.zeros(self.output.shape, np.float32)
        for start in range(0, len(padded) - overlap, _WORDS_PER_BATCH):
            activations = self.responses(
                padded[start : start + _WORDS_PER_BATCH + overlap]
            )
            top_activations = np.sort(
                np.hstack([top_activations, activations]), axis=1
            )[:, -top_k:]
        return float((top_activations * self.output).sum() + self.bias[0])

    def pad(self, values: np.ndarray) -> np.ndarray:
        """Zero-pad a text so every filter tap covers every word and there are enough positions to pool."""
        before = len(self.kernels) - 1
        after = max(len(self.kernels) - 1, self.output.shape[1])
        padded = np.zeros((before + len(values) + after, values.shape[1]), values.dtype)
        padded[before : before + len(values)] = values
        return padded

    def responses(self, padded: np.ndarray) -> np.ndarray:
        """Compute each filter's activation at each position. The trailing taps of narrower filters are zero."""
        num_positions = len(padded) - len(self.kernels) + 1
        activations = (
            self.filter_biases[:, None] + self.kernels[0] @ padded[:num_positions].T
        )
        for tap in range(1, len(self.kernels)):
            activations += self.kernels[tap] @ padded[tap : tap + num_positions].T
        return activations


def fit(
    features: np.ndarray,
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    training: TrainingConfig = TrainingConfig(),
) -> TextCnn:
    """Train a model on in-memory texts in a single process.

    Each text is an array of indices into ``features``, the ``word_features`` of a vocabulary.
    """
    counts = feature_counts(features, texts, labels, training.min_texts)
    return train_round(
        initialize_model(*counts, labels.mean() if len(labels) else 0.0, training),
        features,
        texts,
        labels,
        training,
    )


def train_round(
    initial_model: TextCnn,
    features: np.ndarray,
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    training: TrainingConfig,
    round_index: int = 0,
    num_rounds: int = 1,
) -> TextCnn:
    """Minimize log loss with Adam on class-balanced batches that cover every text at least once.

    The learning rate decays across all ``num_rounds`` rounds; ``round_index`` is the position in that schedule.
    """
    model = TextCnn(
        initial_model.owners, *(weights.copy() for weights in initial_model[1:])
    )
    class_indices = [
        indices for label in (0, 1) if len(indices := np.flatnonzero(labels == label))
    ]
    if not class_indices:
        return model
    rng = np.random.default_rng([training.seed, round_index])
    per_label = training.batch // 2
    steps = math.ceil(
        max(training.steps / num_rounds, max(map(len, class_indices)) / per_label)
    )
    batches = np.hstack(
        [
            _sample_shuffled(indices, steps * per_label, rng).reshape(steps, -1)
            for indices in class_indices
        ]
    )
    kernel_mask = model.kernels != 0
    word_rows = model.rows_of(features)
    dense_params = (model.kernels, model.filter_biases, model.output, model.bias)
    moments = [
        (np.zeros_like(weights), np.zeros_like(weights)) for weights in dense_params
    ]

    for step, batch in enumerate(batches, start=1):
        lr = training.learning_rate * (
            1 - (round_index + step / (steps + 1)) / num_rounds
        )
        batch_grads = [np.zeros_like(weights) for weights in dense_params]
        for example in batch:
            rows = word_rows.take(texts[example], axis=0)
            rows *= rng.random(rows.shape, np.float32) >= training.feature_dropout
            rows *= (
                rng.random((len(rows), 1), np.float32)
                >= training.word_dropout * labels[example]
            )
            pooled_rows, vector_grads, *dense_grads = gradients(
                model, rows, labels[example]
            )
            # Use plain SGD for embeddings: Adam would update rare words as much as common ones.
            np.subtract.at(
                model.embeddings, pooled_rows, lr * vector_grads[..., None, :]
            )
            model.embeddings[_PADDING_INDEX] = 0
            for batch_grad, grad in zip(batch_grads, dense_grads):
                batch_grad += grad
        batch_grads[0] *= kernel_mask
        for weights, grad, (first_moment, second_moment) in zip(
            dense_params, batch_grads, moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            weights -= (
                lr
                * (first_moment / (1 - 0.9**step))
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-3)
            )
    return model


def gradients(model: TextCnn, rows: np.ndarray, label: int) -> tuple[np.ndarray, ...]:
    """Backpropagate one text. Return the embedding rows of the pooled words, then the loss gradients
    with respect to those words' vectors, the kernels, filter biases, output weights and bias.
    """
    rows = model.pad(rows)
    vectors = model.vectors_of(rows)
    activations = model.responses(vectors)
    filters = np.arange(len(model.output))
    top_positions = np.empty(model.output.shape, np.intp)
    top_activations = np.empty_like(model.output)
    for rank in reversed(range(model.output.shape[1])):
        top_positions[:, rank] = max_positions = activations.argmax(axis=1)
        top_activations[:, rank] = np.maximum(activations[filters, max_positions], 0)
        activations[filters, max_positions] = -np.inf

    error = (
        sigmoid((top_activations * model.output).sum() + model.bias) - label
    ).astype(model.output.dtype)
    activation_grads = error * model.output * (top_activations > 0)
    word_positions = top_positions + np.arange(len(model.kernels))[:, None, None]
    vector_grads = activation_grads[..., None] * model.kernels[:, :, None, :]
    kernel_grads = (activation_grads[..., None] * vectors[word_positions]).sum(axis=2)
    return (
        rows[word_positions],
        vector_grads,
        kernel_grads,
        activation_grads.sum(axis=1),
        error * top_activations,
        error,
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return (1 + np.tanh(logits / 2)) / 2


def _feature_buckets(features: np.ndarray, num_buckets: int) -> np.ndarray:
    return (features % np.uint64(num_buckets - 1)).view(np.int64) + 1


def _sample_shuffled(
    indices: np.ndarray, count: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``count`` indices without replacement, reshuffling each time they are exhausted."""
    return np.concatenate(
        [rng.permutation(indices) for _ in range(0, count, len(indices))]
    )[:count]


def initialize_model(
    features: np.ndarray,
    positive_counts: np.ndarray,
    total_counts: np.ndarray,
    base_rate: float,
    training: TrainingConfig,
) -> TextCnn:
    """Initialize weights randomly, setting the first embedding dimension to each feature's association with label 1.

    Max pooling propagates gradients to only a few words per text, so with purely random initialization
    the model would memorize a few dozen examples before finding the predictive words.
    """
    rng = np.random.default_rng(training.seed)
    association = np.maximum(
        wilson_lower_bound(positive_counts, total_counts) - base_rate, 0
    ) / max(1 - base_rate, 0.01)

    # On a bucket collision, the most predictive feature (ties broken by frequency) is written last and keeps the row.
    order = np.lexsort((total_counts, association))
    rows = _feature_buckets(features[order], training.buckets)
    row_hashes = np.zeros(training.buckets, np.uint64)
    embeddings = np.zeros((training.buckets, training.dimensions), np.float32)
    row_hashes[rows] = features[order]
    embeddings[rows] = rng.normal(0, 0.01, (len(rows), training.dimensions))
    embeddings[rows, 0] = association[order]

    widths = np.repeat(training.widths, training.filters_per_width)
    kernels = rng.normal(0, 0.1, (widths.max(), len(widths), training.dimensions))
    kernels[0, :, 0] += 0.3
    kernels *= (np.arange(widths.max())[:, None] < widths)[..., None]
    output = rng.normal(0.05, 0.05, (len(widths), training.pooled))
    weights = (embeddings, kernels, np.zeros(len(widths)), output, np.full(1, -2.0))
    return TextCnn(row_hashes, *(array.astype(np.float32) for array in weights))


def feature_counts(
    features: np.ndarray,
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    min_texts: int = 1,
) -> tuple[np.ndarray, ...]:
    """Return the distinct features with their document frequencies in positive texts and in all texts."""
    column_counts = (
        _common_features(column, texts, labels, min_texts) for column in features.T
    )
    return tuple(map(np.concatenate, zip(*column_counts)))


def _common_features(
    feature_column: np.ndarray,
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    min_texts: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute ``feature_counts`` for a single feature column."""
    features, feature_indices = np.unique(feature_column, return_inverse=True)
    counts_by_label = np.zeros((2, len(features)), np.int32)
    for text, label in zip(texts, labels):
        # NumPy increments a repeated index only once, so each feature counts once per text.
        counts_by_label[label, feature_indices[text]] += 1
    frequent = np.flatnonzero(counts_by_label[0] + counts_by_label[1] >= min_texts)
    return (
        features[frequent],
        counts_by_label[1, frequent],
        counts_by_label[:, frequent].sum(axis=0),
    )


def wilson_lower_bound(
    positive_counts: np.ndarray | Column, total_counts: np.ndarray | Column
) -> np.ndarray | Column:
    """Return the lower bound of the Wilson score interval for the positive rate."""
    rate, z = positive_counts / total_counts, 2.0
    margin = (
        z * (rate * (1 - rate) / total_counts + z**2 / (4 * total_counts**2.0)) ** 0.5
    )
    return (rate + z**2 / (2 * total_counts) - margin) / (1 + z**2 / total_counts)

"""Span-level language identification.

Languages that do not use a word's script are excluded. The rest are scored on the word's character
n-grams (naive Bayes). Viterbi decoding then assigns a language to every word, with a penalty for each
language switch, so a quotation gets its own span while a single loanword does not.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from weirhouse.llm.corpus import (
    CHUNK_BYTES,
    arrow_schema,
    iter_chunks,
    group_entries_by_text,
    map_batches,
    map_chunks,
    sanitize_text,
    select_texts,
)
from weirhouse.llm.words import (
    sizes_to_offsets,
    to_bytes_and_offsets,
    code_points,
    is_letter_or_mark,
    positions_in_runs,
    splitmix64,
    split_words,
    window_hashes,
)
from weirhouse.sources.scratch import stage

UNDETERMINED = "und"

# The first code point of each range of Unicode blocks, and the script of its letters.
SCRIPT_RANGES = (
    (0x0000, "Latin"),
    (0x0370, "Greek"),
    (0x0400, "Cyrillic"),
    (0x0530, "Armenian"),
    (0x0590, "Hebrew"),
    (0x0600, "Arabic"),
    (0x0900, "Devanagari"),
    (0x0980, "Bengali"),
    (0x0A00, "Gurmukhi"),
    (0x0A80, "Gujarati"),
    (0x0B00, "Oriya"),
    (0x0B80, "Tamil"),
    (0x0C00, "Telugu"),
    (0x0C80, "Kannada"),
    (0x0D00, "Malayalam"),
    (0x0D80, "Sinhala"),
    (0x0E00, "Thai"),
    (0x0E80, "Lao"),
    (0x0F00, "Tibetan"),
    (0x1000, "Myanmar"),
    (0x10A0, "Georgian"),
    (0x1100, "Hangul"),
    (0x1200, "Ethiopic"),
    (0x13A0, "Other"),
    (0x1780, "Khmer"),
    (0x1800, "Other"),
    (0x1E00, "Latin"),
    (0x1F00, "Greek"),
    (0x2000, "Other"),
    (0x3040, "Kana"),
    (0x3100, "Other"),
    (0x3400, "Han"),
    (0xA000, "Other"),
    (0xAC00, "Hangul"),
    (0xD800, "Other"),
    (0x20000, "Han"),
)
SCRIPTS = tuple(dict.fromkeys(script for _, script in SCRIPT_RANGES))

_NGRAM_ORDERS = (1, 2, 3, 4)
_NGRAM_BUCKETS = 1 << 17
# The feature vector holds n-gram counts followed by letter counts per script.
_NUM_FEATURES = _NGRAM_BUCKETS + len(SCRIPTS) + 1
# A language uses a script if it accounts for at least this fraction of the language's letters.
_MIN_SCRIPT_SHARE = 0.05
_SMOOTHING = 0.01
# Maximum gap to a word's best score, so one outlier cannot force a switch, and the fixed gap for a wrong script.
_MAX_EVIDENCE = 6.0
_EXCLUSION_PENALTY = 1000.0

_COUNTS_SCHEMA = "lang string, feature bigint, count bigint"
_PREDICTIONS_SCHEMA = "doc_id bigint, lang_pred string, score double, spans array<struct<start: bigint, end: bigint, lang: string>>"


class LanguageModel(NamedTuple):
    """The log probability of each n-gram bucket and the scripts used, per language."""

    languages: list[str]
    gram_scores: np.ndarray
    uses_script: np.ndarray


def train_language_model(
    labeled_documents: DataFrame, max_languages: int = 256
) -> LanguageModel:
    """Train a model on the n-gram and script counts of texts labeled with ``lang``. It takes 0.5 MB per language.

    Rows with a null ``lang`` or no letters are ignored, and duplicate rows are each counted. Raises
    ``ValueError`` if there are more than ``max_languages`` distinct labels.
    """
    output_schema = arrow_schema(_COUNTS_SCHEMA)

    def count_partition_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(_NUM_FEATURES, np.int64))
        for chunk in iter_chunks(batches, 4 * CHUNK_BYTES):
            for lang in chunk["lang"].unique():
                totals[lang.as_py()] += _count_features(
                    chunk["text"].filter(pc.equal(chunk["lang"], lang))
                )
                _check_language_count(len(totals), max_languages)
        for lang, counts in totals.items():
            feature_indices = np.flatnonzero(counts)
            yield pa.record_batch(
                [
                    pa.repeat(lang, len(feature_indices)),
                    feature_indices,
                    counts[feature_indices],
                ],
                output_schema,
            )

    examples = labeled_documents.select(
        col("lang").cast("string"), sanitize_text().alias("text")
    ).where("lang IS NOT NULL")
    counts = (
        map_batches(examples, count_partition_features, _COUNTS_SCHEMA)
        .groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"))
    )
    counts = stage(counts).table
    languages = sorted(
        row.lang for row in counts.select("lang").distinct().take(max_languages + 1)
    )
    _check_language_count(len(languages), max_languages)

    table = counts.toArrow()
    totals = np.zeros((len(languages), _NUM_FEATURES), np.float32)
    lang_indices = pc.index_in(
        table["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    totals[lang_indices, table["feature"].to_numpy()] = table["count"].to_numpy()
    ngram_probs, script_shares = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.hsplit(totals, [_NGRAM_BUCKETS])
    )
    uses_script = script_shares >= _MIN_SCRIPT_SHARE
    # A script that no language uses is allowed for all languages.
    return LanguageModel(
        languages,
        np.log(ngram_probs + _SMOOTHING / _NGRAM_BUCKETS),
        uses_script | ~uses_script.any(axis=0),
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = 10.0
) -> DataFrame:
    """Return each row's ``doc_id``, language ``spans`` (code point offsets), ``lang_pred`` and ``score``.

    ``lang_pred`` is the language with the most letters, with ties broken alphabetically. ``score`` is its share
    of the letters times the model's confidence in those words. Predictions use the full text and no other column.

    Null texts and texts without letters get ``und``, a score of 0 and no spans, as does every text if the model
    has no languages. Rows are classified independently, regardless of id; empty input returns no rows.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(model))

    def predict(chunk: pa.RecordBatch) -> list:
        return [
            chunk["doc_id"],
            *_predict_languages(
                chunk["text"], LanguageModel(*broadcast_model.value), switch_penalty
            ),
        ]

    # A chunk holds one score per word and language, so use smaller chunks when there are many languages.
    chunk_bytes = 4 * CHUNK_BYTES * 8 // max(len(model.languages), 8)
    return map_chunks(
        select_texts(documents), predict, _PREDICTIONS_SCHEMA, chunk_bytes
    )


def script_of(character: str) -> int:
    """Return the 1-based index of the character's script in ``SCRIPTS``, or 0 for a non-word character."""
    if not is_letter_or_mark(character):
        return 0
    _, script = SCRIPT_RANGES[
        bisect_right(SCRIPT_RANGES, ord(character), key=lambda entry: entry[0]) - 1
    ]
    return SCRIPTS.index(script) + 1


def _check_language_count(count: int, max_languages: int) -> None:
    if count > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")


def _iter_ngram_buckets(
    vocabulary: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, yield the n-gram hash buckets of the boundary-padded words and the n-gram count per word."""
    lowercased = pc.utf8_lower(vocabulary)
    lengths = pc.utf8_length(lowercased).to_numpy()
    bounds = sizes_to_offsets(lengths)
    char_hashes = splitmix64(
        np.insert(code_points(to_bytes_and_offsets(lowercased)[0]), bounds, 0).astype(
            np.uint64
        )
    )
    # Characters remaining through the word's end marker, for each position from its start marker onward.
    remaining = np.repeat(lengths + 2, lengths + 1) - positions_in_runs(lengths + 1)
    for order in _NGRAM_ORDERS:
        hashes = window_hashes(char_hashes, order)[: len(remaining)]
        buckets = hashes[remaining[: len(hashes)] >= order].view(np.int64) & (
            _NGRAM_BUCKETS - 1
        )
        yield buckets, np.clip(lengths + 3 - order, 0, lengths + 1)


def _count_features(texts: pa.Array) -> np.ndarray:
    words = split_words(texts, script_of)
    frequencies = np.bincount(words.codes, minlength=len(words.vocabulary))
    counts = np.bincount(
        words.kinds.astype(np.intp) + _NGRAM_BUCKETS, words.lengths(), _NUM_FEATURES
    )
    for buckets, ngram_counts in _iter_ngram_buckets(words.vocabulary):
        counts += np.bincount(
            buckets, np.repeat(frequencies, ngram_counts), _NUM_FEATURES
        )
    return counts.astype(np.int64)


def _relative_word_scores(
    vocabulary: pa.Array, scripts: np.ndarray, model: LanguageModel
) -> np.ndarray:
    """Return a score per language and word, relative to the word's highest-scoring language."""
    scores = np.zeros((len(model.languages), len(vocabulary)), np.float32)
    for buckets, ngram_counts in _iter_ngram_buckets(vocabulary):
        word_indices = np.repeat(np.arange(len(ngram_counts)), ngram_counts)
        for language_scores, ngram_scores in zip(scores, model.gram_scores):
            language_scores += np.bincount(
                word_indices, ngram_scores[buckets], len(ngram_counts)
            ) / len(_NGRAM_ORDERS)
    is_candidate = model.uses_script[:, scripts]
    scores -= scores.max(axis=0, where=is_candidate, initial=-np.inf)
    return np.where(
        is_candidate,
        np.maximum(scores, -_MAX_EVIDENCE),
        np.float32(-_EXCLUSION_PENALTY),
    )


def _predict_languages(
    texts: pa.Array, model: LanguageModel, switch_penalty: float
) -> list:
    """Return the ``lang_pred``, ``score`` and ``spans`` columns for a chunk of texts."""
    languages = pa.array([*model.languages, UNDETERMINED])
    is_classifiable = pc.and_(
        pc.match_substring_regex(texts, r"\p{L}"), bool(model.languages)
    )
    words = split_words(pc.if_else(is_classifiable, texts, ""), script_of)
    scripts = np.zeros(len(words.vocabulary), np.intp)
    scripts[words.codes] = words.kinds
    scores = _relative_word_scores(words.vocabulary, scripts, model).take(
        words.codes, axis=1
    )
    labels = viterbi(scores, words.bounds, switch_penalty)
    text_indices = words.owners()
    lengths = words.lengths()

    letter_counts = np.bincount(
        text_indices * len(languages) + labels, lengths, len(texts) * len(languages)
    ).reshape(len(texts), -1)
    dominant_labels = np.where(
        words.counts > 0, letter_counts.argmax(axis=1), len(model.languages)
    )
    is_dominant = labels == dominant_labels[text_indices]
    score_sums = [
        np.bincount(text_indices, row * is_dominant, len(texts)) for row in scores
    ]
    log_likelihoods = np.array(score_sums, float).reshape(-1, len(texts))
    likelihoods = np.vstack(
        [
            np.exp(log_likelihoods - log_likelihoods.max(axis=0, initial=-np.inf)),
            np.zeros(len(texts)),
        ]
    )
    confidence = likelihoods[dominant_labels, np.arange(len(texts))] / np.maximum(
        likelihoods.sum(axis=0), 1
    )
    letter_share = letter_counts.max(axis=1) / np.maximum(letter_counts.sum(axis=1), 1)

    span_bounds = np.flatnonzero(
        np.diff(text_indices * len(languages) + labels, prepend=-1, append=-1)
    )
    first_words = span_bounds[:-1]
    last_words = span_bounds[1:] - 1
    starts = words.starts[first_words]
    ends = words.starts[last_words] + lengths[last_words]
    spans = group_entries_by_text(
        text_indices[first_words],
        len(texts),
        start=starts,
        end=ends,
        lang=languages.take(labels[first_words]),
    )
    return [languages.take(dominant_labels), letter_share * confidence, spans]


def viterbi(
    scores: np.ndarray, bounds: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return each word's state on the best path through its text, given ``scores[state, word]`` and a switch penalty.

    Decoding is vectorized across texts, sorted longest first, so each step is a few operations on a slice.
    """
    if not scores.size:
        return np.zeros(scores.shape[1], np.intp)
    word_counts = np.diff(bounds)
    length_ranks = np.argsort(np.argsort(-word_counts, kind="stable"))
    steps = positions_in_runs(word_counts)
    step_bounds = sizes_to_offsets(np.bincount(steps))
    packed_indices = step_bounds[steps] + np.repeat(length_ranks, word_counts)
    word_indices = np.empty_like(packed_indices)
    word_indices[packed_indices] = np.arange(len(packed_indices))

    # Forward pass: score the best path ending in each state, relative to the best path overall.
    path_scores = scores.take(word_indices, axis=1)
    previous = np.zeros((len(scores), len(word_counts)), scores.dtype)
    for start, end in zip(step_bounds[:-1].tolist(), step_bounds[1:].tolist()):
        current = path_scores[:, start:end]
        current += np.maximum(previous[:, : end - start], -switch_penalty)
        current -= current.max(axis=0)
        previous = current
    path_scores = path_scores.take(packed_indices, axis=1)

    # Backtrack: a span starts at the most recent word where switching into its state scored better than staying.
    is_entry = np.ones((len(scores), len(packed_indices) + 1), bool)
    is_entry[:, 1:] = path_scores < -switch_penalty
    is_entry[:, bounds] = True
    last_entry = np.maximum.accumulate(
        is_entry * np.arange(len(packed_indices) + 1, dtype=np.int32), axis=1
    )
    span_states = np.full(len(packed_indices), -1)
    first_words = bounds[:-1][word_counts > 0]
    last_words = bounds[1:][word_counts > 0] - 1
    while len(last_words):
        states = path_scores[:, last_words].argmax(axis=0)
        starts = last_entry[states, last_words]
        span_states[starts] = states
        first_words, last_words = (
            first_words[starts > first_words],
            starts[starts > first_words] - 1,
        )
    span_starts = np.flatnonzero(span_states >= 0)
    return np.repeat(
        span_states[span_starts], np.diff(span_starts, append=len(packed_indices))
    )

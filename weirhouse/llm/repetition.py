"""Quality filters that detect repetition within a text using a word-level suffix array.

Suffixes that share a prefix are adjacent in the suffix array, forming a longest common prefix (LCP)
interval. The deepest interval containing a suffix gives the longest repeated passage that starts at
that position. Unlike filters on a few fixed n-gram sizes, this detects repeats of any length.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from weirhouse.llm.corpus import group_entries_by_text, map_chunks, select_texts
from weirhouse.llm.words import Words, to_bytes_and_offsets, split_words, segment_sums

SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,"
    " covered_words bigint, longest_repeat bigint, repeat_spans array<struct<start: bigint, end: bigint>>"
)


class RepetitionThresholds(NamedTuple):
    """Thresholds for the repetition filter, all based on word counts."""

    min_words: int = 50
    window_words: int = 3
    max_window_percent: int = 50
    min_repeat_words: int = 5
    max_covered_fraction: float = 0.3
    max_repeat_words: int = 200


def evaluate_repetition(
    documents: DataFrame, thresholds: RepetitionThresholds = RepetitionThresholds()
) -> DataFrame:
    """Compute repetition metrics and a pass/fail flag per row. Words are case-sensitive and split on ASCII whitespace.

    The base metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that
    duplicate an earlier line) and ``n_repeat_words`` (words in a repeated n-gram of size ``window_words``).
    ``base_failed`` flags texts with too few words or too high a share of ``n_repeat_words``.

    ``repeat_spans`` is the union, in code points, of all occurrences of maximal repeats of at least
    ``min_repeat_words``; ``covered_words`` and ``covered_fraction`` measure its coverage. A text is ``kept``
    if it passes the base checks and neither ``covered_fraction`` nor ``longest_repeat`` exceeds its threshold.

    Null and empty texts score zero on every metric and are not kept. Each row is evaluated in full and
    independently, regardless of its length or id, so no shuffle is needed. Empty input returns no rows.
    """

    def compute_metrics(chunk: pa.RecordBatch) -> list:
        words = split_words(chunk["text"])
        data, offsets = to_bytes_and_offsets(chunk["text"])
        text_indices = words.owners()
        lengths = words.lengths()
        repeat_lengths = maximal_repeats(words)
        longest_repeat = np.zeros(len(chunk), np.int64)
        np.maximum.at(longest_repeat, text_indices, repeat_lengths)
        covered = _repeat_mask(repeat_lengths, thresholds.min_repeat_words)
        span_continues = (
            covered[:-1] & covered[1:] & (text_indices[:-1] == text_indices[1:])
        )
        is_start = covered & ~np.append(False, span_continues)
        is_end = covered & ~np.append(span_continues, False)
        return [
            chunk["doc_id"],
            words.counts,
            segment_sums(lengths, words.bounds),
            np.diff(
                np.searchsorted(np.flatnonzero(np.isin(data, list(SYMBOLS))), offsets)
            ),
            [
                _count_duplicate_lines(text)
                for text in chunk["text"].cast(pa.large_binary()).to_pylist()
            ],
            segment_sums(
                _repeat_mask(repeat_lengths, thresholds.window_words), words.bounds
            ),
            segment_sums(covered, words.bounds),
            longest_repeat,
            group_entries_by_text(
                text_indices[is_start],
                len(chunk),
                start=words.starts[is_start],
                end=(words.starts + lengths)[is_end],
            ),
        ]

    n_words = col("n_words")
    base_failed = (n_words < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_window_percent * n_words
    )
    fraction = col("covered_words") / greatest(n_words, lit(1))
    within_limits = (fraction <= thresholds.max_covered_fraction) & (
        col("longest_repeat") <= thresholds.max_repeat_words
    )
    return map_chunks(select_texts(documents), compute_metrics, _METRICS_SCHEMA).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & within_limits).alias("kept"),
        *(
            "covered_words",
            fraction.alias("covered_fraction"),
            "longest_repeat",
            "repeat_spans",
        ),
    )


def maximal_repeats(words: Words) -> np.ndarray:
    """Return the length of the maximal repeat (one not contained in another) starting at each word, or 0 if none."""
    # Give each text a disjoint alphabet and its own sentinel so that all texts can share one suffix array.
    text_indices = np.arange(len(words.counts))
    alphabet_size = len(words.vocabulary) + 1
    symbols = np.insert(
        words.owners() * alphabet_size + words.codes + 1,
        words.bounds[1:],
        text_indices * alphabet_size,
    )
    order, lcp = suffix_array(symbols)
    repeat_lengths = np.empty(len(symbols), np.int64)
    repeat_lengths[order] = np.maximum(np.append(0, lcp), np.append(lcp, 0))
    extends_left = np.append(0, repeat_lengths[:-1]) > repeat_lengths
    return np.delete(
        np.where(extends_left, 0, repeat_lengths), words.bounds[1:] + text_indices
    )


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP of each suffix with the next. The last symbol must be unique.

    Uses prefix doubling, re-sorting only the suffixes that are still tied. The ranks from each pass show
    whether two substrings of length 1, 2, 4, ... are equal, so the LCP can be computed one bit at a time.
    """
    order = np.arange(len(symbols))
    ranks = np.zeros(len(symbols), np.int32)
    tied = order.copy()
    keys = symbols
    ranks_by_pass = []
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = order[tied[key_order]]
        is_group_start = np.append(True, np.diff(keys[key_order]) != 0)
        ranks[order[tied]] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        keys = (
            ranks[order[tied]].astype(np.int64) * len(symbols)
            + ranks[order[tied] + (1 << len(ranks_by_pass))]
        )
        ranks_by_pass.append(ranks.copy())

    lcp = np.zeros(len(symbols) - 1, np.int64)
    for bit, ranks in reversed(list(enumerate(ranks_by_pass[:-1]))):
        lcp += (ranks[order[:-1] + lcp] == ranks[order[1:] + lcp]) * (1 << bit)
    return order, lcp


def _repeat_mask(repeat_lengths: np.ndarray, min_length: int) -> np.ndarray:
    """Return a mask of the words covered by a repeat of at least ``min_length`` words."""
    positions = np.arange(len(repeat_lengths))
    return (
        np.maximum.accumulate(
            np.where(repeat_lengths >= min_length, positions + repeat_lengths, 0)
        )
        > positions
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))

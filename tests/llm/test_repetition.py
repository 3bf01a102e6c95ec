"""Test repetition metrics against a brute-force n-gram count."""

import random
import re
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import EDGE_CASE_ROWS, documents, normalize_rows, random_text
from tests.support import get_executed_plan, collect_sorted_tuples
from weirhouse.llm import queries
from weirhouse.llm.repetition import evaluate_repetition, suffix_array

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def repeated_ngram_positions(words, ngram_size):
    ngrams = [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(ngram_size)
    }


def reference_metrics(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    repeated_count = len(repeated_ngram_positions(words, 3))
    symbol_count, failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 50 or 100 * repeated_count > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_count,
        failed,
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 3), max_size=70))
def test_suffix_array_and_lcp_match_brute_force(symbols):
    symbols = [*symbols, 0]
    order, lcp = suffix_array(np.array(symbols))
    assert order.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    assert lcp.tolist() == [
        len(commonprefix([symbols[a:], symbols[b:]])) for a, b in pairwise(order)
    ]


def test_base_metrics_match_reference_without_shuffle(spark, corpus_dir, corpus):
    metrics_df = queries.repetition_quality(spark, corpus_dir)
    assert collect_sorted_tuples(metrics_df, *metrics_df.columns[:7]) == sorted(
        (doc_id, *reference_metrics(text)) for doc_id, text in corpus.items()
    )
    assert "Exchange" not in get_executed_plan(metrics_df)
    assert (
        metrics_df.where("kept").count()
        > 0.98 * metrics_df.where("NOT base_failed").count()
    )


def test_repeat_spans_and_longest_repeat_match_brute_force(spark):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(["a ", "é ", "\N{CANOE}\n", "b\t "], k=rng.randint(0, 80)))
        for _ in range(200)
    ]
    for row in evaluate_repetition(documents(spark, enumerate(texts))).collect():
        matches = list(WORD.finditer(texts[row.doc_id]))
        words = [match[0] for match in matches]
        covered = {
            n
            for n, word in enumerate(matches)
            for start, end in row.repeat_spans
            if start <= word.start() < end
        }
        assert covered == repeated_ngram_positions(
            words, 5
        ) and row.covered_words == len(covered)
        assert {end for _, end in row.repeat_spans} == {
            matches[n].end() for n in covered if n + 1 not in covered
        }
        assert row.longest_repeat == max(
            n for n in range(81) if not n or repeated_ngram_positions(words, n)
        )


def test_each_threshold_rejects_independently(spark):
    texts = {
        "clean": random_text(1, 200),
        "covered": f"{random_text(2, 20)} {random_text(3, 60)} {random_text(2, 20)}",
        "at the limit": f"{random_text(2, 15)} {random_text(3, 70)} {random_text(2, 15)}",
        "long repeat": f"{random_text(4, 201)} {random_text(5, 3000)} {random_text(4, 201)}",
        "one word": "again " * 100_000,
    }
    metrics_df = evaluate_repetition(documents(spark, enumerate(texts.values())))
    assert collect_sorted_tuples(
        metrics_df, "doc_id", "base_failed", "kept", "longest_repeat"
    )[1:] == [
        (1, False, False, 20),
        (2, False, True, 15),
        (3, False, False, 201),
        (4, True, False, 99_999),
    ]
    assert metrics_df.where("doc_id = 0").first().kept


def test_handles_edge_case_rows_and_empty_input(spark):
    metrics_df = evaluate_repetition(documents(spark, EDGE_CASE_ROWS))
    expected = [
        (doc_id, *reference_metrics(text or ""), len(text or "") > 100)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert normalize_rows(
        collect_sorted_tuples(metrics_df, *metrics_df.columns[:8])
    ) == normalize_rows(expected)
    assert collect_sorted_tuples(
        evaluate_repetition(documents(spark, [(1, None)])), "n_words", "repeat_spans"
    ) == [(0, [])]
    assert evaluate_repetition(documents(spark, [])).isEmpty()

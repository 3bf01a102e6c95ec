"""Tests for benchmark decontamination: exact matches, substituted values and clean documents. Questions are synthetic."""

import re

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    normalize_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import read_table_rows, collect_sorted_tuples
from weirhouse.llm import queries
from weirhouse.llm.decontamination import drop_contaminated, find_contamination
from weirhouse.sources.tables import create_local_dataframe

TEMPLATE = "{} paddles {} {} before lunch and {} paddles {} {} after it. How much further does {} paddle than him?"
QUESTION = TEMPLATE.format("Ann", 12, "km", "Bob", 7, "km", "Ann")


def benchmark(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "item_id bigint, text string")
    )


def get_contamination_results(spark, items, passages):
    rows = [
        (doc_id, f"{random_text(doc_id, 30)}\n{passage} {random_text(99, 30)}")
        for doc_id, passage in enumerate(passages)
    ]
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, enumerate(items))
    )
    return [
        row[1:]
        for row in collect_sorted_tuples(
            result_df, "doc_id", "item_ids", "changed_slots"
        )
    ]


def test_flags_documents_sharing_a_13_gram_with_a_benchmark_item(
    spark, corpus_dir, corpus
):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[start:] for start in range(13))))

    item_ngrams = {
        row["item_id"]: extract_ngrams(row["text"])
        for row in read_table_rows(corpus_dir, "benchmark")
    }
    doc_ngrams = {doc_id: extract_ngrams(text) for doc_id, text in corpus.items()}
    expected = sorted(
        (doc_id, [item for item in sorted(item_ngrams) if item_ngrams[item] & ngrams])
        for doc_id, ngrams in doc_ngrams.items()
    )
    actual = collect_sorted_tuples(
        queries.benchmark_contamination(spark, corpus_dir),
        "doc_id",
        "item_ids",
        "contaminated",
    )
    assert actual == [(doc_id, ids, bool(ids)) for doc_id, ids in expected] and any(
        ids for _, ids in expected
    )


def test_detects_only_consistent_value_substitutions(spark, as_if_large):
    cases = {
        QUESTION: ([0], 0),
        QUESTION.upper().replace(" ", " | "): ([0], 0),
        TEMPLATE.format(
            "Mary Jo", "1,250.5", "miles", "Li", "three", "miles", "Mary Jo"
        ): ([0], 5),
        TEMPLATE.format("Bob", 5, "km", "Ann", 5, "km", "Bob"): ([0], 4),
        TEMPLATE.format("Eve", 3, "miles", "Li", 4, "miles", "Kim"): ([], 0),
        TEMPLATE.format("Eve", 3, "miles", "Eve", 4, "miles", "Eve"): ([], 0),
        TEMPLATE.format("Eve", 3, "miles", "Li", 4, "hours", "Eve"): ([], 0),
        TEMPLATE.format(
            "nobody", "many", "boats", "everyone", "few", "rafts", "anyone"
        ): ([], 0),
    }
    assert get_contamination_results(spark, [QUESTION], cases) == list(cases.values())


def test_flags_long_overlaps_but_not_short_or_slot_only_matches(spark):
    words = random_text(50, 60).split()
    values_only_item = "Ann 1 Bob 2 Cy 3 Di 4 Ed 5 Flo 6 Gil 7"
    items = [" ".join(words), "which oar floats best here", "yes", values_only_item]
    cases = {
        " ".join(words[20:33]): [0],
        " ".join(words[20:32]): [],
        " ".join([*words[:9], "inserted", *words[9:18]]): [0],
        "Which oar floats best here?": [1],
        "which oar floats best, yes": [],
        "Jo 8 Kim 9 Li 1 Max 2 Ned 3 Oz 4 Pat 5": [],
        f"{values_only_item} {items[1]}": [1, 3],
    }
    assert [
        item_ids for item_ids, _ in get_contamination_results(spark, items, cases)
    ] == list(cases.values())


def test_common_phrase_does_not_cause_join_explosion(spark, as_if_large):
    # Joining every document to every item would produce hundreds of millions of rows.
    phrase = "choose the best answer to the following question"
    items = [
        (item_id, f"{phrase} abc {random_text(item_id, 12)}") for item_id in range(3000)
    ]
    rows = [
        (doc_id, f"{random_text(3000 + doc_id, doc_id % 9)} {phrase} def")
        for doc_id in range(1, 6000)
    ]
    rows.append((0, items[5][1]))
    actual = collect_sorted_tuples(
        find_contamination(documents(spark, rows), benchmark(spark, items)),
        "doc_id",
        "item_ids",
    )
    assert actual == [(0, [5]), *((doc_id, []) for doc_id in range(1, 6000))]


def test_handles_edge_case_documents_and_benchmark_items(spark):
    null_id_text = random_text(51, 20)
    benchmark_df = benchmark(
        spark,
        [
            (3, QUESTION),
            (2, QUESTION),
            (2, QUESTION),
            (4, None),
            (5, ""),
            (None, null_id_text),
        ],
    )
    contaminated_rows = [
        (7, QUESTION),
        (None, null_id_text),
        *[(8, f"{QUESTION}\n" * 500)] * 2,
        (9, f"{random_text(9, 100_000)} {QUESTION}"),
    ]
    docs = documents(spark, [*EDGE_CASE_ROWS, *contaminated_rows])
    expected = [(doc_id, []) for doc_id, _ in EDGE_CASE_ROWS] + [
        (7, [2]),
        (None, [None]),
        (8, [2]),
        (8, [2]),
        (9, [2]),
    ]
    assert normalize_rows(
        collect_sorted_tuples(
            find_contamination(docs, benchmark_df), "doc_id", "item_ids"
        )
    ) == normalize_rows(expected)
    assert collect_sorted_tuples(
        drop_contaminated(docs, benchmark_df)
    ) == collect_sorted_tuples(documents(spark, EDGE_CASE_ROWS))
    assert drop_contaminated(docs, benchmark(spark, [])).count() == docs.count()
    assert find_contamination(documents(spark, []), benchmark_df).isEmpty()

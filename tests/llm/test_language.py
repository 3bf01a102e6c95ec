"""Tests for language identification: Viterbi decoding against exhaustive search, and accuracy on held-out documents."""

import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.samples import EDGE_CASE_ROWS, documents, normalize_rows
from tests.support import read_table_rows, collect_sorted_tuples
from weirhouse.llm import queries
from weirhouse.llm.language import identify_languages, train_language_model, viterbi
from weirhouse.llm.words import sizes_to_offsets
from weirhouse.sources.tables import TableFolder, create_local_dataframe

SENTENCES = {
    "en": "the weather on the river was fine and they paddled through the whole morning",
    "de": "das Wetter auf dem Fluss war schön und sie paddelten durch den ganzen Morgen",
    "ru": "погода на реке была хорошей и они гребли всё утро",
    "ja": "川の天気は良く、彼らは午前中ずっと漕いだ",
}


def make_labelled_df(spark, rows):
    return create_local_dataframe(spark, rows, "lang string, text string")


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_labelled_df(
            spark,
            [*SENTENCES.items(), (None, "unlabelled"), ("xx", None), ("xx", "12")],
        )
    )


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(9)
    offsets = sizes_to_offsets(rng.integers(0, 7, 60))
    scores = rng.integers(-6, 1, (3, offsets[-1])).astype(np.float32)
    labels = viterbi(scores, offsets, 3.0)

    def score_path(path, start):
        switches = sum(
            prev_state != next_state for prev_state, next_state in pairwise(path)
        )
        return (
            sum(scores[state, start + step] for step, state in enumerate(path))
            - 3 * switches
        )

    for start, end in pairwise(offsets):
        best_score = max(
            score_path(path, start) for path in product(range(3), repeat=end - start)
        )
        assert score_path(labels[start:end], start) == best_score


def test_accuracy_on_held_out_documents(spark, corpus_dir):
    expected_langs = {
        row["doc_id"]: row["lang"] for row in read_table_rows(corpus_dir, "documents")
    }
    rows = queries.document_languages(spark, corpus_dir).collect()
    assert len(rows) == len(expected_langs) and all(0 < row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert (
        np.mean(
            [
                row.lang_pred == expected_langs[row.doc_id]
                for row in rows
                if row.held_out
            ]
        )
        > 0.98
    )


def test_concatenated_held_out_documents_are_segmented_at_language_boundaries(
    spark, corpus_dir
):
    docs = TableFolder(spark, corpus_dir)["documents"]
    trained_model = train_language_model(docs.where(~queries.is_held_out()))
    held_out_df = docs.where(queries.is_held_out())
    monolingual_df = (
        identify_languages(held_out_df, trained_model)
        .where("size(spans) = 1")
        .join(docs, "doc_id")
    )
    passages = {
        lang: text[:400]
        for _, lang, text in collect_sorted_tuples(
            monolingual_df.where("n_chars > 400"), "doc_id", "lang", "text"
        )
    }
    (row,) = identify_languages(
        documents(spark, [(1, " ".join(passages.values()))]), trained_model
    ).collect()
    assert [span.lang for span in row.spans] == list(passages) and row.score < 0.4
    assert all(abs(span.start - 401 * i) < 25 for i, span in enumerate(row.spans))


def test_script_change_forces_language_switch_but_loanword_does_not(spark, model):
    texts = [
        "they paddled through the schön morning",
        "they paddled through the хорошей morning",
        "ずっと 12",
        "ποτάμι",
    ]
    rows = sorted(
        identify_languages(documents(spark, enumerate(texts)), model).collect()
    )
    assert [
        [(texts[row.doc_id][start:end], lang) for start, end, lang in row.spans]
        for row in rows[:3]
    ] == [
        [(texts[0], "en")],
        [("they paddled through the", "en"), ("хорошей", "ru"), ("morning", "en")],
        [("ずっと", "ja")],
    ]
    assert rows[3].lang_pred in SENTENCES and rows[3].score < 0.5


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [*EDGE_CASE_ROWS, (8, "12 + \u0301 \N{CANOE}")]
    predictions = identify_languages(documents(spark, rows), model).collect()
    actual = [
        (row.doc_id, row.lang_pred == "und", row.score > 0) for row in predictions
    ]
    letter_flags = [
        (doc_id, any(map(str.isalpha, text or ""))) for doc_id, text in rows
    ]
    assert normalize_rows(actual) == normalize_rows(
        (doc_id, not has_letter, has_letter) for doc_id, has_letter in letter_flags
    )
    assert collect_sorted_tuples(
        identify_languages(documents(spark, [(1, None)]), model)
    ) == [(1, "und", 0.0, [])]
    assert (
        model.languages == sorted(SENTENCES)
        and identify_languages(documents(spark, []), model).isEmpty()
    )


def test_training_accepts_empty_input_and_enforces_max_languages(spark):
    empty_model = train_language_model(make_labelled_df(spark, []))
    assert collect_sorted_tuples(
        identify_languages(documents(spark, [(1, "oar")]), empty_model)
    ) == [(1, "und", 0.0, [])]
    with pytest.raises(Exception, match="more than 3 languages"):
        train_language_model(
            make_labelled_df(spark, SENTENCES.items()), max_languages=3
        )

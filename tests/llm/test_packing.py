"""Tests that best-fit packing matches a linear search and that documents can be recovered from packed sequences."""

import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    normalize_rows,
    reference_token_ids,
)
from tests.support import collect_sorted_tuples
from weirhouse.llm import queries
from weirhouse.llm.packing import (
    CONTEXT_LENGTH,
    assemble_sequences,
    best_fit,
    split_into_pieces,
    pack_documents,
    pack_pieces,
)
from weirhouse.llm.tokens import ID_TYPE


def validate_and_count_sequence_tokens(packed_df):
    """Assert that the pieces in each sequence are contiguous and return the token count per sequence."""
    sequences = defaultdict(dict)
    for sequence_id, offset, length in collect_sorted_tuples(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset not in sequences[sequence_id]
        sequences[sequence_id][offset] = length
    assert all(
        list(pieces) == list(accumulate(pieces.values(), initial=0))[:-1]
        for pieces in sequences.values()
    )
    return [sum(pieces.values()) for pieces in sequences.values()]


@settings(deadline=None, database=None)
@given(
    st.sampled_from([1, 7, 16]).flatmap(
        lambda window: st.tuples(st.just(window), st.lists(st.integers(1, window)))
    )
)
def test_best_fit_selects_bin_with_smallest_sufficient_capacity(case):
    window, lengths = case
    remaining_capacity = {}
    for length, (bin_id, offset) in zip(
        lengths, best_fit(lengths, window), strict=True
    ):
        best_capacity = min(
            (
                capacity
                for capacity in remaining_capacity.values()
                if capacity >= length
            ),
            default=window,
        )
        assert (
            remaining_capacity.get(bin_id, window) == best_capacity == window - offset
        )
        remaining_capacity[bin_id] = best_capacity - length


@pytest.mark.parametrize("length", [0, 9, None])
def test_best_fit_rejects_invalid_piece_lengths(length):
    with pytest.raises(ValueError):
        list(best_fit([length], 8))


def test_corpus_is_split_only_at_context_length_with_minimal_padding(
    spark, corpus_dir, corpus
):
    token_ids = {
        doc_id: np.array(reference_token_ids(text, 1), ID_TYPE)
        for doc_id, text in corpus.items()
    }
    pieces = {
        (doc_id, start): ids[start : start + CONTEXT_LENGTH]
        for doc_id, ids in token_ids.items()
        for start in range(0, len(ids), CONTEXT_LENGTH)
    }
    packed_df = queries.packed_pieces(spark, corpus_dir)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(ids), len(token_ids[doc_id]))
        for (doc_id, start), ids in pieces.items()
    ]
    assert collect_sorted_tuples(packed_df, *packed_df.columns[:5]) == sorted(expected)
    token_counts = validate_and_count_sequence_tokens(packed_df)
    assert max(token_counts) == CONTEXT_LENGTH and sum(
        token_counts
    ) > 0.99 * CONTEXT_LENGTH * len(token_counts)


def test_edge_case_rows_can_be_recovered_from_padded_sequences(spark):
    pieces_df = split_into_pieces(
        documents(spark, EDGE_CASE_ROWS), window=100
    ).withColumn("offset", lit("clash"))
    packed_df = pack_pieces(pieces_df, 4000, window=100, group_pieces=500)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, window=100, pad_id=3).collect()
    }
    assert sorted(validate_and_count_sequence_tokens(packed_df)) == sorted(
        sum(row.lengths) for row in sequences.values()
    )
    for row in sequences.values():
        num_tokens = sum(row.lengths)
        assert np.frombuffer(row.ids, ID_TYPE)[num_tokens:].tolist() == [3] * (
            100 - num_tokens
        ) * (num_tokens.bit_count() > 1)

    def extract_token_ids(piece):
        return np.frombuffer(sequences[piece.sequence_id].ids, ID_TYPE)[piece.offset :][
            : piece.length
        ].tolist()

    tokenised_docs = [
        (doc_id, reference_token_ids(text, 1)) for doc_id, text in EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, start, ids[start : start + 100])
        for doc_id, ids in tokenised_docs
        for start in range(0, len(ids), 100)
    ]
    actual = [
        (piece.doc_id, piece.start, extract_token_ids(piece))
        for piece in packed_df.collect()
    ]
    assert normalize_rows(actual) == normalize_rows(expected)


def test_empty_input_produces_no_sequences(spark):
    assert assemble_sequences(pack_documents(documents(spark, []))).isEmpty()

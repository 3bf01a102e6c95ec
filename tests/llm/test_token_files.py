"""Test token ids against the reference tokenizer, and lossless round trips through the range coder and token files."""

import io
import os
import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    normalize_rows,
    reference_token_ids,
    random_text,
)
from tests.support import collect_sorted_tuples
from weirhouse.llm import queries
from weirhouse.llm.piece_cache import PieceCache
from weirhouse.llm.range_coder import MAX_BLOCK_IDS, decode_block, encode_block
from weirhouse.llm.token_files import (
    TokenFileWriter,
    read_documents,
    read_token_files,
    write_token_files,
)
from weirhouse.llm.tokens import ID_TYPE, TextEncoder
from weirhouse.llm.words import to_bytes_and_offsets


def test_piecewise_encoding_matches_whole_text_encoding(spark):
    rng = random.Random(5)
    encoder = TextEncoder(spark)
    pieces = [*" \n\t\r,.'st1é日\x00\x1c\x85\xa0\u1680\u2003\u3000\N{CANOE}"]
    pieces += ["  ", "ll", "the", "<|endoftext|>", "x" * 22]
    for _ in range(3):
        texts = [
            "".join(rng.choices(pieces, k=rng.randint(0, 30))) for _ in range(2000)
        ]
        ids, offsets = encoder.encode(pa.array(texts), 7)
        assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == [
            reference_token_ids(text, 7) for text in texts
        ]


def test_other_tokenizer_types_use_whole_text_encoding(spark):
    encoder = TextEncoder(
        spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    ids, offsets = encoder.encode(pa.array(["Long  OAR", "", "long oar"]), 0)
    first, empty, last = (tokens.tolist() for tokens in np.split(ids, offsets[1:-1]))
    assert first == last and len(first) > 2 and empty == [0]


def test_cache_returns_correct_values_under_eviction():
    rng = random.Random(6)
    cache = PieceCache(64)
    hits = 0
    for _ in range(300):
        pieces = list(
            {
                bytes(rng.choices(b"\x00a", k=rng.choice([1, 2, 3, 23, 24, 25, 400])))
                for _ in range(20)
            }
        )
        entries = cache.find(*to_bytes_and_offsets(pa.array(pieces)))
        hits += np.count_nonzero(entries)
        misses = to_bytes_and_offsets(pa.array(pieces).filter(entries == 0))
        entries[entries == 0] = cache.add(*misses, *misses)
        assert cache.values(entries).to_pylist() == pieces
    assert hits > 300


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 200_000), min_size=1, max_size=40),
    st.integers(1, 30),
)
def test_block_round_trip_preserves_ids(ids, repeats):
    assert decode_block(encode_block(np.array(ids * repeats))).tolist() == ids * repeats


def test_range_coder_learns_each_context_order():
    rng = np.random.default_rng(7)
    size = MAX_BLOCK_IDS // 4
    first, second = rng.integers(0, 64, (2, size))
    cases = [
        (rng.permutation(MAX_BLOCK_IDS), 23),
        (np.zeros(size, int), 0.2),
        (first, 6.3),
        (np.stack([first, 64 + first], axis=1).ravel(), 3.4),
        (np.stack([first, 64 + second, 128 + (first ^ second)], axis=1).ravel(), 5.6),
    ]
    for ids, max_bits_per_id in cases:
        block = encode_block(ids)
        assert (decode_block(block) == ids).all() and 8 * len(
            block
        ) < max_bits_per_id * len(ids)


def test_detects_corruption():
    ids = np.random.default_rng(8).integers(0, 500, 3000).astype(ID_TYPE)
    writer = TokenFileWriter(1000)
    writer.add(pa.array([1]), ids, np.array([3000]))
    content = writer.content()
    block = encode_block(ids[2000:])
    # Simulated corruption: a modified byte, a truncated file and a missing final block.
    for corrupted in (
        content[:-99] + b"?" + content[-98:],
        content[:-5],
        content[: -len(block) - 8],
        b"other",
    ):
        with pytest.raises(ValueError):
            list(read_documents(io.BytesIO(corrupted)))
    with pytest.raises(ValueError, match="checksum"):
        decode_block(block[:-99] + b"??" + block[-97:])


def test_corpus_round_trip_preserves_order(spark, as_if_large, corpus_dir, corpus):
    tokens_by_doc = {
        doc_id: np.array(reference_token_ids(corpus[doc_id], 0), ID_TYPE)
        for doc_id in sorted(corpus)
    }
    starts = accumulate(map(len, tokens_by_doc.values()), initial=0)
    expected = [
        (doc_id, start, len(tokens), zlib.crc32(tokens))
        for (doc_id, tokens), start in zip(tokens_by_doc.items(), starts)
    ]
    assert (
        collect_sorted_tuples(queries.token_file_round_trip(spark, corpus_dir))
        == expected
    )


def test_edge_case_rows_span_blocks_and_files_and_orphan_files_are_ignored(
    spark, settings, tmp_path
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    rows = [
        *EDGE_CASE_ROWS,
        (-(2**63), random_text(1, 9)),
        (2**63 - 1, random_text(2, 9)),
    ]
    manifest_df = write_token_files(
        documents(spark, rows), str(tmp_path), end_id=9, file_ids=100, block_ids=50_000
    )
    files = sorted(tmp_path.glob("*.cmrc"))
    assert (
        collect_sorted_tuples(manifest_df, "file") == [(file.name,) for file in files]
        and len(files) > 3
    )
    (tmp_path / "of-a-lost-task.cmrc").write_bytes(files[0].read_bytes())

    result_rows = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in result_rows] == [
        None,
        None,
        -(2**63),
        1,
        2,
        3,
        4,
        5,
        6,
        6,
        7,
        7,
        2**63 - 1,
    ]
    assert [row.start for row in result_rows] == list(
        accumulate((row.n_tokens for row in result_rows[:-1]), initial=0)
    )
    actual = [
        (row.doc_id, np.frombuffer(row.ids, ID_TYPE).tolist()) for row in result_rows
    ]
    assert normalize_rows(actual) == normalize_rows(
        (doc_id, reference_token_ids(text, 9)) for doc_id, text in rows
    )


def test_empty_input_writes_no_token_files(spark, tmp_path):
    assert write_token_files(documents(spark, []), str(tmp_path)).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()

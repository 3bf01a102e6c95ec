"""Test WARC archives: lossless round trips and layout compatibility with a standard Zstandard reader."""

import hashlib
import io
import struct
from datetime import UTC, datetime

import pytest
import zstandard

from tests.llm.samples import normalize_rows, random_text, with_conflicting_columns
from tests.support import read_table_rows, collect_sorted_tuples
from weirhouse.llm import queries
from weirhouse.llm.warc import (
    read_archive_records,
    compress_archive,
    build_page_record,
    parse_record,
    read_warc,
    write_warc,
)
from weirhouse.sources.tables import TableFolder, create_local_dataframe


def pages(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "page_id bigint, url string, html string")
    )


def expected_records(rows):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    for page_id, payload in payloads:
        canonical_id = min(
            (
                other_id
                for other_id, other_payload in payloads
                if other_payload == payload and other_id is not None
            ),
            default=None,
        )
        refers_to = (
            canonical_id if len(payload) >= 100 and canonical_id != page_id else None
        )
        record_type = "response" if refers_to is None else "revisit"
        yield page_id, len(payload), hashlib.sha256(
            payload
        ).hexdigest(), record_type, refers_to


def test_sample_pages_round_trip(spark, corpus_dir):
    rows = [tuple(row.values()) for row in read_table_rows(corpus_dir, "pages")]
    assert collect_sorted_tuples(queries.warc_round_trip(spark, corpus_dir)) == sorted(
        expected_records(rows)
    )


def test_records_decompress_independently_with_embedded_dictionary(
    spark, corpus_dir, tmp_path
):
    write_warc(
        TableFolder(spark, corpus_dir)["pages"],
        str(tmp_path),
        datetime(2024, 3, 1, tzinfo=UTC),
    )
    (archive,) = (file.read_bytes() for file in tmp_path.glob("*.warc.zst"))
    magic, length = struct.unpack_from("<2I", archive)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive[8 : 8 + length])
    )
    assert magic == 0x184D2A5D and dictionary.dict_id()

    size_without_dictionary = 0
    for row in read_warc(spark, str(tmp_path)).collect():
        assert (
            zstandard.get_frame_parameters(archive[row.offset :]).dict_id
            == dictionary.dict_id()
        )
        record = (
            zstandard.ZstdDecompressor(dictionary)
            .decompressobj()
            .decompress(archive[row.offset :])
        )
        header, _, block = record.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and header.endswith(
            b"Content-Length: %d" % (len(block) - 4)
        )
        assert b"WARC-Date: 2024-03-01T00:00:00Z" in header and block.endswith(
            (row.payload or b"") + b"\r\n\r\n"
        )
        size_without_dictionary += len(zstandard.compress(record))
    assert len(archive) < 0.9 * size_without_dictionary


def test_edge_case_pages_and_many_duplicates_round_trip(spark, as_if_large, tmp_path):
    # Synthetic pages whose URL and payload attempt header and record injection.
    injection_row = (
        5,
        "http://example.com/é \r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    )
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "u", "x" * 99),
        (4, "u", "x" * 99),
        injection_row,
        (6, "u", random_text(6, 300_000)),
    ]
    rows += [(page_id, "u", "é" * 50) for page_id in (None, 10, *range(10, 900))] + [
        (None, "u", "y" * 100)
    ] * 2
    manifest_df = write_warc(pages(spark, rows), str(tmp_path), archive_bytes=100_000)
    records_df = read_warc(spark, str(tmp_path))
    actual = collect_sorted_tuples(
        records_df,
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    assert (
        normalize_rows(actual) == normalize_rows(expected_records(rows))
        and manifest_df.count() > 8
    )
    assert collect_sorted_tuples(
        records_df.where("page_id IN (1, 5)"), "url", "payload"
    ) == [
        (None, b""),
        (
            "http://example.com/%C3%A9%20%0D%0AWARC-Type:%20revisit",
            injection_row[2].encode(),
        ),
    ]


def test_empty_input_writes_no_archive_and_overwrite_fails(spark, tmp_path):
    assert (
        write_warc(pages(spark, []), str(tmp_path)).isEmpty()
        and read_warc(spark, str(tmp_path)).isEmpty()
    )
    with pytest.raises(Exception, match="already exists"):
        write_warc(pages(spark, []), str(tmp_path))


def test_detects_corruption():
    # Simulated corruption: a digest mismatch and a truncated archive.
    record = build_page_record(1, "u", "0" * 64, 2, b"hi", None, "2024-03-01T00:00:00Z")
    with pytest.raises(ValueError, match="digest"):
        parse_record(record)
    with pytest.raises(ValueError, match="ends inside"):
        list(read_archive_records(io.BytesIO(compress_archive([record], 3)[:-3])))

"""Read and write web pages as WARC 1.1 archives with Zstandard dictionary compression.

The layout follows the IIPC's "Zstandard Compression for WARC Files": a leading skippable frame holds
the dictionary, and each record is a separate frame. This allows random access to individual records,
while shared headers and markup are stored only once.
"""

import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    sha2,
    when,
    xxhash64,
)

from weirhouse.llm.corpus import arrow_schema, batch_by_size, map_batches
from weirhouse.llm.manifests import repartition_files, read_manifest, write_manifest
from weirhouse.operators.joins import lookup_join
from weirhouse.operators.key_filter import KeyFilter
from weirhouse.sources import storage
from weirhouse.sources.files import open_file, write_new_file
from weirhouse.sources.scratch import stage

DICTIONARY_MAGIC = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_SKIPPABLE_HEADER_FORMAT = "<2I"
_SKIPPABLE_HEADER_BYTES = struct.calcsize(_SKIPPABLE_HEADER_FORMAT)
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_DEFAULT_URI = "about:blank"
_DOUBLE_CRLF = b"\r\n\r\n"

_DICTIONARY_BYTES = 112_640
# Zstandard dictionary training works well with a sample a few tens of times the dictionary size.
_SAMPLE_BYTES_PER_DICTIONARY_BYTE = 30
_ROWS_PER_BATCH = 256
_READ_BYTES = 1 << 14
_BATCH_BYTES = 4 << 20

_MANIFEST_SCHEMA = "file string, n_records bigint, raw_bytes bigint, n_bytes bigint"
_RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint,"
    " payload_digest string, payload_bytes bigint, payload binary, file string, offset bigint"
)


class Page(NamedTuple):
    """A parsed response or revisit record. Revisits have a payload digest and size but no ``payload``."""

    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    payload_digest: str
    payload_bytes: int
    payload: bytes | None


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 64 << 20,
    level: int = 3,
) -> DataFrame:
    """Write one WARC record per row (``page_id``, ``url``, ``html``) and return the archive manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID is
    written as a response and the rest as revisits. Each archive holds about ``archive_bytes`` before
    compression and has a dictionary trained on its own records.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and invalid URI characters
    are percent-encoded. Duplicate rows produce duplicate records. A page with a null ID can be a revisit
    but never a revisit target. Other columns are ignored, and empty input produces no archives.
    """
    root = storage.qualify_path(pages.sparkSession, path)
    output_schema = arrow_schema(_MANIFEST_SCHEMA)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(start, _ROWS_PER_BATCH)
            for batch in batches
            for start in range(0, len(batch), _ROWS_PER_BATCH)
        )
        records = (
            build_page_record(date=date, **row)
            for rows in slices
            for row in rows.to_pylist()
        )
        for index, group in enumerate(
            batch_by_size(((len(record), record) for record in records), archive_bytes)
        ):
            content = compress_archive(
                [_build_warcinfo_record(date, group[0]), *group], level
            )
            name = f"{TaskContext.get().partitionId():07d}-{index:05d}-{xxhash.xxh3_64_hexdigest(content)}.warc.zst"
            write_new_file(root, name, content)
            yield pa.record_batch(
                [[name], [len(group)], [sum(map(len, group))], [len(content)]],
                output_schema,
            )

    return write_manifest(
        map_batches(
            _with_revisit_references(pages, min_revisit_bytes),
            write_partition,
            _MANIFEST_SCHEMA,
        ),
        root,
    )


def _with_revisit_references(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build the input columns for ``build_page_record``. Only revisit candidates go through the join."""
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    pages = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), payload.alias("payload")
    )
    pages = pages.withColumns(
        {"digest": sha2("payload", 256), "size": F.length("payload")}
    )
    revisits, metrics = stage(
        _find_revisits(pages.where(col("size") >= min_revisit_bytes))
    )
    bloom_filter = KeyFilter.of(revisits, xxhash64("page.page_id"), metrics["rows"])
    is_candidate = bloom_filter.might_hold(pages.sparkSession, xxhash64("page_id"))
    candidates = lookup_join(
        pages.where(is_candidate).select("*", _page_key()), revisits, "page"
    )
    all_pages = pages.where(~is_candidate).unionByName(
        candidates, allowMissingColumns=True
    )
    payload = when(isnull("refers_to"), col("payload")).alias("payload")
    return all_pages.select("page_id", "url", "digest", "size", payload, "refers_to")


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Map each duplicate ``page`` to the ID of its original (``refers_to``) without shuffling payloads."""
    digests = stage(pages.select("page_id", "digest")).table
    originals = digests.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), count("*").alias("copies")
    )
    duplicates = lookup_join(
        digests, originals.where("copies > 1"), "digest", how="inner"
    )
    return (
        duplicates.where("page_id IS DISTINCT FROM refers_to")
        .select(_page_key(), "refers_to")
        .distinct()
    )


def _page_key() -> Column:
    """Return a composite join key that distinguishes pages with null or duplicate IDs."""
    return F.struct("page_id", "digest").alias("page")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per archived page, with the ``Page`` fields and the ``file`` and ``offset`` of its frame.

    The read fails if a response payload does not match its digest.
    """
    root = storage.qualify_path(spark, path)
    output_schema = arrow_schema(_RECORD_SCHEMA)
    manifest = read_manifest(spark, root, _MANIFEST_SCHEMA)

    def iter_rows_with_size(file: str) -> Iterator[tuple[int, tuple]]:
        with open_file(f"{root}/{file}") as stream:
            for offset, record in read_archive_records(stream):
                if page := parse_record(record):
                    yield len(record), (*page, file, offset)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (name for batch in batches for name in batch["file"].to_pylist()):
            for rows in batch_by_size(iter_rows_with_size(file), _BATCH_BYTES):
                yield pa.record_batch(list(zip(*rows)), output_schema)

    return repartition_files(manifest.select("file"), manifest.count()).mapInArrow(
        read_partition, _RECORD_SCHEMA
    )


def build_page_record(
    page_id: int | None,
    url: str | None,
    digest: str,
    size: int,
    payload: bytes | None,
    refers_to: int | None,
    date: str,
) -> bytes:
    """Build a response record, or a revisit record if ``refers_to`` is set. Both include the HTTP headers."""
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(f"{page_id} {digest}"),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, _URI_SAFE_CHARS) if url else _DEFAULT_URI,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    if refers_to is not None:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(f"{refers_to} {digest}")
        fields["WARC-Refers-To-Date"] = date
        fields["WARC-Truncated"] = "length"
        fields["Refers-To-Page-ID"] = refers_to
    http_header = _serialize_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": size},
    )
    return _serialize_record(fields, http_header + (payload or b""))


def _build_warcinfo_record(date: str, first_record: bytes) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(hashlib.sha256(first_record).hexdigest()),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: weirhouse\r\nformat: WARC File Format 1.1\r\n"
    )


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, name).urn}>"


def _serialize_record(fields: dict, block: bytes) -> bytes:
    return (
        _serialize_header("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + _DOUBLE_CRLF
    )


def _serialize_header(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _DOUBLE_CRLF


def parse_record(record: bytes) -> Page | None:
    """Parse a response or revisit record into a ``Page``. Return ``None`` for other record types."""
    fields, body = _split_header(record)
    if fields["WARC-Type"] not in ("response", "revisit"):
        return None
    http_fields, payload = _split_header(body[: int(fields["Content-Length"])])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(
            f"the payload of record {fields['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    url = (
        None if fields["WARC-Target-URI"] == _DEFAULT_URI else fields["WARC-Target-URI"]
    )
    size = int(http_fields["Content-Length"])
    return Page(
        page_id,
        url,
        fields["WARC-Type"],
        refers_to,
        digest,
        size,
        payload if is_response else None,
    )


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_DOUBLE_CRLF)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def compress_archive(records: list[bytes], level: int) -> bytes:
    """Return a compressed dictionary frame followed by one checksummed frame per record."""
    dictionary = _build_dictionary(records, level)
    compressed_dict = zstandard.ZstdCompressor(level, write_checksum=True).compress(
        dictionary.as_bytes()
    )
    compressor = zstandard.ZstdCompressor(
        level, dict_data=dictionary, write_checksum=True
    )
    dictionary_frame = (
        struct.pack(_SKIPPABLE_HEADER_FORMAT, DICTIONARY_MAGIC, len(compressed_dict))
        + compressed_dict
    )
    return b"".join([dictionary_frame, *map(compressor.compress, records)])


def _build_dictionary(
    records: list[bytes], level: int
) -> zstandard.ZstdCompressionDict:
    """Train a dictionary on evenly spaced records, repeating them if there are too few for the trainer."""
    total_bytes = sum(map(len, records))
    size = min(_DICTIONARY_BYTES, max(1024, total_bytes // 100))
    stride = max(1, total_bytes // (size * _SAMPLE_BYTES_PER_DICTIONARY_BYTE))
    samples = [record[:_DICTIONARY_BYTES] for record in records[::stride]]
    samples *= -(-16 // len(samples))
    return zstandard.train_dictionary(
        size, samples, k=256, d=8, f=18, steps=1, split_point=1.0, level=level
    )


def read_archive_records(stream: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """Yield the frame offset and decompressed bytes of each record in an archive."""
    magic, length = struct.unpack(
        _SKIPPABLE_HEADER_FORMAT, stream.read(_SKIPPABLE_HEADER_BYTES)
    )
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive does not start with a dictionary frame")
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(zstandard.decompress(stream.read(length)))
    )
    consumed = _SKIPPABLE_HEADER_BYTES + length
    buffer = b""
    while buffer := buffer or stream.read(_READ_BYTES):
        offset = consumed
        frame = decompressor.decompressobj()
        chunks = []
        while not frame.eof:
            if not (buffer := buffer or stream.read(_READ_BYTES)):
                raise ValueError("the archive ends inside a record")
            chunks.append(frame.decompress(buffer))
            consumed = consumed + len(buffer) - len(frame.unused_data)
            buffer = frame.unused_data
        yield offset, b"".join(chunks)

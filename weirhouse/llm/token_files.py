"""Read and write a corpus as compressed token id files, in document order.

A file consists of ``MAGIC`` followed by frames, each prefixed with its length and CRC-32. The first frame
is the document index (document id, non-null flag, token count). Each remaining frame is one range-coded
block. All blocks except the last are full, so a document may span block boundaries.
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import accumulate
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from weirhouse.llm.corpus import arrow_schema, iter_chunks, map_batches, select_texts
from weirhouse.llm.manifests import repartition_files, read_manifest, write_manifest
from weirhouse.llm.range_coder import MAX_BLOCK_IDS, decode_block, encode_block
from weirhouse.llm.tokens import ID_TYPE, TextEncoder
from weirhouse.llm.words import sizes_to_offsets, to_binary_array
from weirhouse.sources import storage
from weirhouse.sources.files import open_file, write_new_file
from weirhouse.sources.tables import create_local_dataframe

MAGIC = b"CMRC\x00\x00\x00\x01"

_FRAME_HEADER_FORMAT = "<2I"
_FRAME_HEADER_BYTES = struct.calcsize(_FRAME_HEADER_FORMAT)
_MANIFEST_SCHEMA = "file string, part int, start_in_part bigint, n_documents bigint, n_tokens bigint, n_bytes bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def write_token_files(
    documents: DataFrame,
    output_dir: str,
    vocabulary_path: str | None = None,
    end_id: int = 0,
    file_ids: int = 1 << 24,
    block_ids: int = MAX_BLOCK_IDS,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, write files of about ``file_ids`` tokens, and return their manifest.

    Documents are sorted by ``doc_id`` within each file and across files in name order. Null ids sort first,
    and rows with duplicate ids remain separate documents, ordered by text hash. A null or empty text
    encodes to just ``end_id``, a long text spans several blocks, and empty input produces no token files.
    """
    spark = documents.sparkSession
    root = storage.qualify_path(spark, output_dir)
    encoder = TextEncoder(spark, vocabulary_path)
    output_schema = arrow_schema(_MANIFEST_SCHEMA)

    def build_files(batches: Iterator[pa.RecordBatch]) -> Iterator[TokenFileWriter]:
        writer = TokenFileWriter(block_ids)
        for chunk in iter_chunks(batches):
            token_ids, offsets = encoder.encode(chunk["text"], end_id)
            writer.add(chunk["doc_id"], token_ids, np.diff(offsets))
            if writer.n_tokens >= file_ids:
                yield writer
                writer = TokenFileWriter(block_ids)
        if writer.n_tokens:
            yield writer

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for file_index, writer in enumerate(build_files(batches)):
            content = writer.content()
            name = f"{partition_id:07d}-{file_index:05d}-{xxhash.xxh3_64_hexdigest(content)}.cmrc"
            write_new_file(root, name, content)
            entry = (
                name,
                partition_id,
                token_offset,
                writer.n_documents,
                writer.n_tokens,
                len(content),
            )
            yield pa.record_batch([[value] for value in entry], output_schema)
            token_offset += writer.n_tokens

    sorted_df = select_texts(documents).orderBy("doc_id", xxhash64("text"))
    return write_manifest(
        map_batches(sorted_df, write_partition, _MANIFEST_SCHEMA), root
    )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` (little-endian uint32)."""
    root = storage.qualify_path(spark, input_dir)
    output_schema = arrow_schema(_DOCUMENT_SCHEMA)
    manifest = read_manifest(spark, root, _MANIFEST_SCHEMA)
    # Collects only one total per write task.
    partition_sizes = dict(
        sorted(manifest.groupBy("part").agg(F.sum("n_tokens")).collect())
    )
    partition_offsets = create_local_dataframe(
        spark,
        zip(partition_sizes, accumulate(partition_sizes.values(), initial=0)),
        "part int, first bigint",
    )
    files = manifest.join(partition_offsets, "part").select(
        "file", (col("first") + col("start_in_part")).alias("start")
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            with open_file(f"{root}/{entry['file']}") as stream:
                for doc_ids, offsets, token_ids in read_documents(stream):
                    packed = to_binary_array(
                        token_ids, (offsets - offsets[0]) * ID_TYPE.itemsize
                    )
                    columns = [
                        doc_ids,
                        entry["start"] + offsets[:-1],
                        np.diff(offsets),
                        packed,
                    ]
                    yield pa.record_batch(columns, names=output_schema.names).cast(
                        output_schema
                    )

    return repartition_files(files, manifest.count()).mapInArrow(
        read_partition, _DOCUMENT_SCHEMA
    )


class TokenFileWriter:
    """Builds a token file in memory, compressing each block as soon as it is full."""

    def __init__(self, block_ids: int):
        self.n_documents = self.n_tokens = 0
        self._block_ids = block_ids
        self._entries: list[np.ndarray] = []
        self._blocks: list[bytes] = []
        self._waiting = np.empty(0, ID_TYPE)

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray
    ) -> None:
        """Append documents, given their concatenated token ids and per-document token counts."""
        has_id = doc_ids.is_valid().to_numpy(zero_copy_only=False)
        self._entries.append(
            np.stack([doc_ids.fill_null(0).to_numpy(), has_id, token_counts]).astype(
                "<i8"
            )
        )
        self.n_documents += len(token_counts)
        self.n_tokens += len(token_ids)
        self._waiting = np.concatenate([self._waiting, token_ids])
        while len(self._waiting) >= self._block_ids:
            self._blocks.append(encode_block(self._waiting[: self._block_ids]))
            self._waiting = self._waiting[self._block_ids :]

    def content(self) -> bytes:
        """Serialize the complete file to bytes."""
        index_frame = zlib.compress(np.concatenate(self._entries, axis=1).tobytes())
        frames = [
            index_frame,
            *self._blocks,
            *([encode_block(self._waiting)] if len(self._waiting) else []),
        ]
        return MAGIC + b"".join(
            struct.pack(_FRAME_HEADER_FORMAT, len(frame), zlib.crc32(frame)) + frame
            for frame in frames
        )


def read_documents(
    stream: BinaryIO,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """For each block, yield the ``doc_id``s, file-relative token offsets and token ids of the documents ending in it."""
    frames = _read_frames(stream)
    raw_doc_ids, has_id, token_counts = np.frombuffer(
        zlib.decompress(next(frames)), "<i8"
    ).reshape(3, -1)
    doc_ids = pa.array(raw_doc_ids, mask=has_id == 0)
    offsets = sizes_to_offsets(token_counts)
    start_doc, buffer = 0, np.empty(0, ID_TYPE)
    for block in frames:
        buffer = np.concatenate([buffer, decode_block(block)])
        end_doc = (
            np.searchsorted(offsets, offsets[start_doc] + len(buffer), "right") - 1
        )
        token_ids, buffer = np.split(buffer, [offsets[end_doc] - offsets[start_doc]])
        yield doc_ids[start_doc:end_doc], offsets[start_doc : end_doc + 1], token_ids
        start_doc = end_doc
    if start_doc < len(token_counts):
        raise ValueError("a token file ends before its last document")


def _read_frames(stream: BinaryIO) -> Iterator[bytes]:
    if stream.read(len(MAGIC)) != MAGIC:
        raise ValueError("not a token file")
    while header := stream.read(_FRAME_HEADER_BYTES):
        length, checksum = struct.unpack(_FRAME_HEADER_FORMAT, header)
        frame = stream.read(length)
        if zlib.crc32(frame) != checksum:
            raise ValueError("a frame of a token file does not match its checksum")
        yield frame

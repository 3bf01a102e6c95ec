"""Pack documents into training sequences using best-fit decreasing bin packing.

Based on Ding et al., "Fewer Truncations Improve Language Modeling" (2024): a document is split only if it
exceeds the context window, and pieces are assigned, longest first, to the fullest window they fit in.
``pack_documents`` runs both steps, and ``assemble_sequences`` concatenates the pieces of each window.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    floor,
    lit,
    octet_length,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from weirhouse.functions.money import sum_counts_or_zero
from weirhouse.llm.corpus import map_chunks, select_texts
from weirhouse.llm.tokens import ID_TYPE, TextEncoder
from weirhouse.llm.words import sizes_to_offsets, to_binary_array, positions_in_runs

CONTEXT_LENGTH = 2048

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_PLACEMENT_COLUMNS = ("sequence_id", "offset")
# Number of low bits of a sequence id that hold its index within the group. The high bits hold the group id.
_SEQUENCE_BITS = 32


def pack_documents(
    documents: DataFrame,
    vocabulary: str | None = None,
    end_id: int = 1,
    window: int = CONTEXT_LENGTH,
) -> DataFrame:
    """Split documents with ``split_into_pieces`` and pack them with ``pack_pieces``. Token ids are shuffled once."""
    # Every token is at least one byte, so the byte length gives an upper bound.
    max_pieces = (
        select_texts(documents)
        .agg(sum_counts_or_zero(floor(octet_length("text") / window) + 1))
        .first()[0]
    )
    return pack_pieces(
        split_into_pieces(documents, vocabulary, end_id, window), max_pieces, window
    )


def split_into_pieces(
    documents: DataFrame,
    vocabulary: str | None = None,
    end_id: int = 1,
    window: int = CONTEXT_LENGTH,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into full windows and a remainder.

    Returns ``doc_id``, ``start`` (the offset in the document), ``length``, ``doc_tokens`` and ``ids``
    (little-endian uint32). A null or empty text yields one piece containing only ``end_id``. Each row
    is treated as a separate document, even if its id is null or duplicated.
    """
    encoder = TextEncoder(documents.sparkSession, vocabulary)

    def tokenize_and_split(chunk: pa.RecordBatch) -> list:
        ids, bounds = encoder.encode(chunk["text"], end_id)
        doc_lengths = np.diff(bounds)
        piece_counts = -(-doc_lengths // window)
        doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
        starts = positions_in_runs(piece_counts) * window
        lengths = np.minimum(doc_lengths[doc_indices] - starts, window)
        packed_ids = to_binary_array(ids, sizes_to_offsets(lengths) * ID_TYPE.itemsize)
        return [
            chunk["doc_id"].take(doc_indices),
            starts,
            lengths,
            doc_lengths[doc_indices],
            packed_ids,
        ]

    return map_chunks(select_texts(documents), tokenize_and_split, _PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    num_pieces: int,
    window: int = CONTEXT_LENGTH,
    group_pieces: int = 8192,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have ``doc_id``, ``start`` and ``length`` columns.

    Existing ``sequence_id`` and ``offset`` columns are replaced; all others pass through. ``num_pieces``
    may be an estimate. Pieces are hash-partitioned into groups of about ``group_pieces`` that are packed
    independently, so each group reflects the corpus's length distribution and task memory does not grow
    with corpus size. Ties are broken by ``doc_id`` and ``start``. Sequence ids are unique but not
    consecutive. Empty input returns no sequences.
    """
    pieces = pieces.drop(*_PLACEMENT_COLUMNS)
    num_groups = max(1, -(-num_pieces // group_pieces))
    schema = StructType(
        [
            *pieces.schema,
            *(StructField(name, LongType()) for name in _PLACEMENT_COLUMNS),
        ]
    )

    def pack_group(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("start", "ascending"),
        ]
        table = pa.Table.from_struct_array(group["piece"])
        longest_first = pc.sort_indices(table, sort_keys).to_numpy()
        placements = np.empty((len(table), 2), np.int64)
        placements[longest_first] = list(
            best_fit(table["length"].take(longest_first).to_pylist(), window)
        )
        window_ids, offsets = placements.T
        sequence_ids = (key[0].as_py() << _SEQUENCE_BITS) + window_ids
        return table.append_column("sequence_id", [sequence_ids]).append_column(
            "offset", [offsets]
        )

    group_id = pmod(xxhash64("doc_id", "start", "length"), lit(num_groups)).alias(
        "group"
    )
    return (
        pieces.select(group_id, struct("*").alias("piece"))
        .groupBy("group")
        .applyInArrow(pack_group, schema)
    )


def assemble_sequences(
    packed: DataFrame, window: int = CONTEXT_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, piece ``lengths`` (for attention masks) and ``ids``.

    Sequences are padded to ``window`` unless their length is a power of two, since those already
    fit a batch of that length.
    """
    pieces = array_sort(collect_list(struct("offset", "length", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        pieces.alias("pieces"), F.sum("length").alias("filled")
    )
    pad_length = (
        when(bit_count("filled") == 1, 0).otherwise(window - col("filled")).cast("int")
    )
    padding = substring(
        lit(np.full(window, pad_id, ID_TYPE).tobytes()),
        1,
        pad_length * ID_TYPE.itemsize,
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return sequences.select(
        "sequence_id",
        col("pieces.length").alias("lengths"),
        concat(ids, padding).alias("ids"),
    )


def best_fit(lengths: Iterable[int], window: int) -> Iterator[tuple[int, int]]:
    """Yield ``(window_id, offset)`` for each length, choosing the fullest window it fits in or opening a new one."""
    open_windows = WindowCapacityTree(window)
    num_windows = 0
    for length in lengths:
        if not length or not 0 < length <= window:
            raise ValueError(f"a piece must have 1 to {window} tokens, not {length}")
        if capacity := open_windows.tightest(length):
            window_id = open_windows.take(capacity)
        else:
            window_id = num_windows
            capacity = window
            num_windows = num_windows + 1
        yield window_id, window - capacity
        if capacity > length:
            open_windows.put(capacity - length, window_id)


class WindowCapacityTree:
    """Segment tree that indexes windows by remaining capacity. Each node stores the maximum of its subtree."""

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._by_room: dict[int, list[int]] = {}

    def tightest(self, length: int) -> int:
        """Return the smallest remaining capacity that is at least ``length``, or 0 if no window fits."""
        if self._most_room[1] < length:
            return 0
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._leaves

    def take(self, capacity: int) -> int:
        """Remove a window with exactly this remaining capacity and return its id."""
        window_id = self._by_room[capacity].pop()
        if not self._by_room[capacity]:
            self._set(capacity, 0)
        return window_id

    def put(self, capacity: int, window_id: int) -> None:
        """Add a window with the given remaining capacity."""
        self._by_room.setdefault(capacity, []).append(window_id)
        self._set(capacity, capacity)

    def _set(self, capacity: int, value: int) -> None:
        node = self._leaves + capacity
        while node and self._most_room[node] != value:
            self._most_room[node] = value
            node, value = node // 2, max(value, self._most_room[node ^ 1])

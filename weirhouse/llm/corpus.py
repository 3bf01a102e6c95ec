"""Shared helpers for reading document tables and joining operator results back to them.

A document table has an integer ``doc_id`` column and a ``text`` column. Operators read no other
columns, so additional columns may have any name.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weirhouse.operators.joins import lookup_join
from weirhouse.operators.key_filter import KeyFilter
from weirhouse.sources.scratch import stage

# Bytes of text a task processes at once. Intermediate arrays use tens of times as much memory.
CHUNK_BYTES = 1 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def sanitize_text(column: str = "text") -> Column:
    """Convert a column to valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def select_texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and any ``extra_cols``."""
    return documents.select(
        col("doc_id").cast("long"), sanitize_text().alias("text"), *extra_cols
    )


def row_key() -> Column:
    """Build the ``row`` join key, which distinguishes documents even when their IDs are null or duplicated."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(sanitize_text()).alias("text_hash"),
    ).alias("row")


ROW_KEY_FIELD = "row struct<doc_id: bigint, text_hash: bigint>"


def split_by_findings(
    documents: DataFrame, findings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return documents guaranteed to have no findings, and the rest left-joined to ``findings`` on ``row``.

    The second DataFrame nests the original columns in a ``document`` struct. Only those candidate
    documents are shuffled; the first DataFrame bypasses the join.
    """
    findings, metrics = stage(findings)
    key_filter = KeyFilter.of(findings, xxhash64("row.doc_id"), metrics["rows"])
    is_candidate = key_filter.might_hold(
        documents.sparkSession, xxhash64(col("doc_id").cast("long"))
    )
    candidates = documents.where(is_candidate).select(
        row_key(), struct("*").alias("document")
    )
    return documents.where(~is_candidate), lookup_join(candidates, findings, "row")


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def chunk_ranges(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices of consecutive texts totalling about ``chunk_bytes`` each. A single text is never split."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // chunk_bytes, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with about ``chunk_bytes`` of ``text`` each."""
    for batch in batches:
        # Workers are reused, so Arrow's pool would otherwise retain the peak memory of earlier operators.
        pa.default_memory_pool().release_unused()
        yield from (
            batch[row_slice] for row_slice in chunk_ranges(batch["text"], chunk_bytes)
        )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python workers, unless the session already configures it.

    Each task holds several copies of a batch off-heap, which is costly at Spark's default of 64 MB.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, 4 * CHUNK_BYTES)


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a limited batch size."""
    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(transform, schema)


def map_chunks(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``transform`` to each chunk on the executors. It must return one array per column of ``schema``."""
    output_schema = arrow_schema(schema)

    def apply(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches, chunk_bytes):
            yield pa.record_batch(
                list(transform(chunk)), names=output_schema.names
            ).cast(output_schema)

    return map_batches(df, apply, schema)


def batch_by_size(
    sized_items: Iterable[tuple[int, object]], target_size: int
) -> Iterator[list]:
    """Group consecutive items into batches, ending each once its total size reaches or exceeds ``target_size``."""
    batch, batch_size = [], 0
    for item_size, item in sized_items:
        batch.append(item)
        batch_size += item_size
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def group_entries_by_text(
    text_indices: np.ndarray, num_texts: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Group entries into one list of structs per text. ``text_indices`` must be sorted in ascending order."""
    entries = pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(num_texts + 1)), entries
    )

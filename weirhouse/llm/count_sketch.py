"""A fixed-size sketch that gives an upper bound on the frequency of each hash in a corpus."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from weirhouse.llm.corpus import iter_chunks

# With 32-bit counts, the sketch uses 16 MiB.
NUM_BUCKETS = 1 << 22

_NUM_PAGES = 512
_SCHEMA = "page int, cells array<int>, counts array<float>"

Counts = Iterable[tuple[np.ndarray, np.ndarray]]


def bucket_indices(hashes: np.ndarray) -> np.ndarray:
    """Return the bucket index of each hash."""
    return hashes.view(np.int64) & (NUM_BUCKETS - 1)


def count_hashes(
    df: DataFrame, hash_fn: Callable[[pa.Array], np.ndarray]
) -> np.ndarray:
    """Build a sketch of the hashes of all texts. Per-task partial sketches are shuffled by page and merged."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _to_pages(
            _table(
                (bucket_indices(hash_fn(chunk["text"])), np.float32(1))
                for chunk in iter_chunks(batches)
            )
        )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _to_pages(_table(_from_pages(batches)))

    pages = (
        df.select("text")
        .mapInArrow(count, _SCHEMA)
        .repartition("page")
        .mapInArrow(merge, _SCHEMA)
    )
    return _table(_from_pages(pages.toArrow().to_batches()))


def _table(counts: Counts) -> np.ndarray:
    sketch = np.zeros(NUM_BUCKETS, np.float32)
    for buckets, increments in counts:
        np.add.at(sketch, buckets, increments)
    return sketch


def _to_pages(sketch: np.ndarray) -> pa.RecordBatch:
    buckets = np.flatnonzero(sketch > 0).astype(np.int32)
    offsets = np.searchsorted(
        buckets, np.arange(_NUM_PAGES + 1) * (NUM_BUCKETS // _NUM_PAGES)
    )
    buckets, counts = (
        pa.ListArray.from_arrays(offsets, values)
        for values in (buckets, sketch[buckets])
    )
    pages = pa.record_batch(
        {
            "page": np.arange(_NUM_PAGES, dtype=np.int32),
            "cells": buckets,
            "counts": counts,
        }
    )
    return pages.filter(np.diff(offsets) > 0)


def _from_pages(batches: Iterable[pa.RecordBatch]) -> Counts:
    return (
        (batch["cells"].flatten().to_numpy(), batch["counts"].flatten().to_numpy())
        for batch in batches
    )

"""Cluster near-duplicate documents by the weighted Jaccard similarity of their word shingles.

1. Compute a BagMinHash signature for each text. Texts with identical shingle bags share one representative.
2. Bucket the representatives by LSH band. Buckets with the same minimum id (the leader) are merged
   into one candidate group, so a text is shuffled once per group rather than once per band.
3. Split each group into bounded tiles. A task computes the exact overlaps within a tile and returns one
   edge per text it can connect. Most groups fit in a single tile. A large group of true duplicates
   spans several, but stays connected through its leader, which is replicated to every tile.
4. A large group that remains disconnected usually shares only boilerplate. Regroup its texts by their
   rarest shingles (prefix filtering, Xiao et al. 2008), which provably loses no edges, and verify the
   tiles that could still merge two clusters.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from weirhouse.llm.bag_minhash import (
    pairwise_intersection_sizes,
    build_shingle_bags,
    compute_signatures,
)
from weirhouse.llm.corpus import (
    ROW_KEY_FIELD,
    map_chunks,
    row_key,
    split_by_findings,
    select_texts,
)
from weirhouse.llm.count_sketch import bucket_indices, count_hashes
from weirhouse.llm.words import positions_in_runs, window_hashes
from weirhouse.operators.dedupe import first_per_key
from weirhouse.operators.graph import connected_components
from weirhouse.operators.joins import lookup_join
from weirhouse.operators.key_filter import KeyFilter
from weirhouse.sources.scratch import stage

# Floating-point tolerance, so that pairs exactly at the threshold are not lost to rounding.
_EPSILON = 1e-6


class SimilarityConfig(NamedTuple):
    """Similarity threshold and candidate generation settings for near-duplicate detection.

    With the default bands, the false negative rate for a pair exactly at the threshold is 1 in 20 million.
    The block size, in shingles and in texts, bounds the work per task and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 4
    block_shingles: int = 1 << 18
    block_texts: int = 192


def near_duplicate_classes(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the minimum id in its connected component) and ``is_duplicate`` per row.

    Texts are lowercased, split on whitespace and compared in full. A text shorter than one shingle
    matches only texts with the same words, and all texts without words, including nulls, form one class.
    Rows that share an id are treated as the same document and each get a result. A row with a null id
    takes the class of a text with an identical shingle bag, or a null class if there is none. Empty
    input returns no rows.
    """
    classes = _assign_classes(documents, config)
    return classes.select(
        "row.doc_id", "class_id", _is_duplicate().alias("is_duplicate")
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate documents, keeping one row with the minimum id per class. All columns are preserved."""
    row_counts = _assign_classes(documents, config).groupBy("row", "class_id").count()
    affected = row_counts.where(_is_duplicate() | (col("count") > 1)).select(
        "row", _is_duplicate().alias("goes")
    )
    unaffected, candidates = split_by_findings(documents, affected)
    deduplicated = first_per_key(
        candidates.where("goes IS NOT TRUE"), ["row"], [xxhash64(to_json("document"))]
    )
    return unaffected.union(deduplicated.select("document.*"))


def _is_duplicate() -> Column:
    return ~col("class_id").eqNullSafe(col("row.doc_id"))


def _assign_classes(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the ``row`` key and ``class_id`` of each document."""
    signatures = stage(_compute_signatures(documents, config)).table
    min_ids = signatures.groupBy("digest").agg(F.min("row.doc_id").alias("doc_id"))
    representatives = first_per_key(
        signatures.where("row.doc_id IS NOT NULL AND weight > 0"),
        ["digest"],
        ["row.doc_id"],
    )
    band_buckets = representatives.select(
        explode("bands").alias("bucket"),
        "row.doc_id",
        "weight",
        col("row.doc_id").alias("component"),
    )
    members, metrics = stage(
        _with_block_counts(_candidate_groups(band_buckets), config),
        most_blocks=F.max("blocks"),
    )
    texts = _candidate_texts(documents, members, metrics["rows"])

    own_block = array(_block_id("blocks"))
    blocks = when(
        col("doc_id") == col("leader"), sequence(lit(0), col("blocks") - 1)
    ).otherwise(own_block)
    tiles = members.join(texts, "doc_id").withColumn("tile", explode(blocks))
    components = connected_components(_verify_candidates(tiles, config))
    if (metrics["most_blocks"] or 0) > 1:
        edges = _large_group_edges(
            members.where("blocks > 1"), components, texts, config
        )
        components = _merge_components(components, connected_components(edges))

    rows = lookup_join(signatures.select("row", "digest"), min_ids, "digest")
    return _with_components(rows, components).select(
        "row", col("component").alias("class_id")
    )


def _compute_signatures(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the ``row`` key, the shingle bag's ``digest`` and ``weight``, and the LSH buckets in ``bands``."""
    bands = config.bands
    band_slots = config.band_slots

    def hash_chunk(chunk: pa.RecordBatch) -> list:
        bags = build_shingle_bags(chunk["text"], config.shingle_words)
        digests = [
            xxhash.xxh3_128_digest(bag)
            for bag in np.split(bags.shingles, bags.bounds[1:-1])
        ]
        buckets = window_hashes(
            compute_signatures(bags, bands * band_slots).ravel(), band_slots
        )[::band_slots].view(np.int64)
        buckets_by_text = pa.ListArray.from_arrays(
            np.arange(len(chunk) + 1) * bands, buckets
        )
        return [chunk["row"], digests, bags.weights, buckets_by_text]

    schema = f"{ROW_KEY_FIELD}, digest binary, weight bigint, bands array<bigint>"
    return map_chunks(select_texts(documents, row_key()), hash_chunk, schema)


def _candidate_groups(bucket_members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components, keyed by ``leader`` (the bucket's minimum id)."""
    spans_components = F.min("component") < F.max("component")
    buckets = bucket_members.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), spans_components.alias("is_divided")
    )
    members = lookup_join(
        bucket_members, buckets.where("is_divided"), "bucket", how="inner"
    )
    return members.select("leader", "doc_id", "weight", "component").distinct()


def _with_block_counts(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Add ``blocks``, the number of blocks required by each member's candidate group."""
    block_counts = members.groupBy("leader").agg(
        _required_blocks(lit(True), config).alias("blocks")
    )
    return lookup_join(members, block_counts, "leader")


def _required_blocks(condition: Column, config: SimilarityConfig) -> Column:
    """Count the blocks needed for matching rows, clamping each weight between ``1 / block_texts`` and one full block."""
    block_size = config.block_shingles
    cost = least(
        greatest("weight", lit(block_size // config.block_texts)), lit(block_size)
    )
    return ceil(F.sum(when(condition, cost).otherwise(0)) / block_size)


def _block_id(block_count_col: str) -> Column:
    return pmod(xxhash64("doc_id"), block_count_col)


def _candidate_texts(
    documents: DataFrame, members: DataFrame, num_members: int
) -> DataFrame:
    """Return the candidates' ``doc_id`` and ``text``. Most other texts are filtered out before the join."""
    key_filter = KeyFilter.of(members, xxhash64("doc_id"), num_members)
    texts = select_texts(documents).where(
        key_filter.might_hold(documents.sparkSession, xxhash64("doc_id"))
    )
    return stage(texts.join(members, "doc_id", "left_semi").distinct()).table


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup_join(df, components.withColumnRenamed("node", "doc_id"), "doc_id")
    return joined.withColumn("component", coalesce("component", "doc_id"))


def _merge_components(components: DataFrame, merges: DataFrame) -> DataFrame:
    """Relabel ``components`` using ``merges``, which maps existing component ids to merged ones."""
    relabeled = _with_components(
        components.withColumnRenamed("component", "doc_id"), merges
    )
    return relabeled.select("node", "component").unionByName(merges)


def _verify_candidates(tiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return edges connecting the components of similar texts within each tile, at most one per text."""

    def find_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("component")
        bags = build_shingle_bags(tile["text"].combine_chunks(), config.shingle_words)
        intersection = pairwise_intersection_sizes(bags)
        union = np.add.outer(bags.weights, bags.weights) - intersection
        components = tile["component"].to_numpy()
        roots = components[
            _component_roots(intersection >= config.threshold * union - _EPSILON)
        ]
        return pa.table(
            {"high": components[roots < components], "low": roots[roots < components]}
        )

    texts = tiles.select("leader", "tile", "component", "text")
    return texts.groupBy("leader", "tile").applyInArrow(
        find_edges, "high bigint, low bigint"
    )


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's connected component, given an adjacency matrix."""
    roots = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def _large_group_edges(
    large_groups: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Find all cross-component edges among the members of candidate groups that span multiple blocks."""
    members = _with_components(
        large_groups.select(col("leader").alias("bucket"), "doc_id", "weight"),
        components,
    )
    unresolved = _candidate_groups(members).select("doc_id", "component").distinct()
    prefixes = stage(
        _prefix_filter_shingles(stage(texts.join(unresolved, "doc_id")).table, config)
    ).table

    # Size filter: the lower-weight text of a similar pair must also allow a match of its own weight.
    anchors = prefixes.where("weight <= heaviest_partner").groupBy("bucket")
    limits = anchors.agg(
        F.min("weight").alias("lightest_host"),
        F.max("heaviest_partner").alias("heaviest_guest"),
    )
    eligible = lookup_join(prefixes, limits, "bucket", how="inner")
    eligible = eligible.where(
        "heaviest_partner >= lightest_host AND weight <= heaviest_guest"
    )
    regrouped = stage(_candidate_groups(eligible)).table
    return _verify_candidates(_cross_block_tiles(regrouped, texts, config), config)


def _prefix_filter_shingles(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Emit a ``bucket`` for each shingle that could be the rarest one a text shares with a similar text.

    The overlap is limited to that shingle and the more frequent ones, which gives ``heaviest_partner``,
    an upper bound on the weight of a match. The bound holds for any consistent global ordering, so
    approximate counts are sufficient. A text with enough unique shingles shares no bucket.
    """
    shingle_words = config.shingle_words
    threshold = config.threshold
    sketch = count_hashes(
        texts, lambda chunk: build_shingle_bags(chunk, shingle_words).levels()
    )
    sketch_bc = texts.sparkSession.sparkContext.broadcast(sketch)

    def extract_prefixes(chunk: pa.RecordBatch) -> list:
        bags = build_shingle_bags(chunk["text"], shingle_words)
        text_indices = bags.owners()
        levels = bags.levels()
        counts = sketch_bc.value[bucket_indices(levels)]
        weights = bags.weights[text_indices]
        rarest_first = np.lexsort((levels, counts, text_indices))
        max_weights = (
            (weights - positions_in_runs(bags.weights)) * (1 + 1 / threshold)
            - weights
            + _EPSILON
        )
        selected = np.flatnonzero(
            (max_weights >= threshold * weights) & (counts[rarest_first] > 1)
        )
        docs = chunk.select(["doc_id", "component"]).take(text_indices[selected])
        return [
            levels[rarest_first[selected]].view(np.int64),
            *docs.columns,
            weights[selected],
            max_weights[selected],
        ]

    schema = "bucket bigint, doc_id bigint, component bigint, weight bigint, heaviest_partner double"
    return map_chunks(texts, extract_prefixes, schema)


def _cross_block_tiles(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Build two-block tiles that cover every pair in a group, except pairs within its largest component."""
    sizes = members.groupBy("leader", "component").count()
    largest = sizes.groupBy("leader").agg(
        F.max(struct("count", "component"))["component"].alias("largest")
    )
    members = lookup_join(members, largest, "leader").withColumn(
        "is_outside", col("component") != col("largest")
    )
    block_counts = members.groupBy("leader").agg(
        _required_blocks(col("is_outside"), config).alias("outer"),
        _required_blocks(~col("is_outside"), config).alias("inner"),
    )
    # Blocks outside the largest component are numbered first.
    block = when(col("is_outside"), _block_id("outer")).otherwise(
        col("outer") + _block_id("inner")
    )
    num_paired_blocks = col("outer") + when(col("is_outside"), col("inner")).otherwise(
        0
    )
    candidates = lookup_join(members, block_counts, "leader").join(texts, "doc_id")
    candidates = candidates.withColumn(
        "other", explode(sequence(lit(0), num_paired_blocks - 1))
    )
    return candidates.withColumn(
        "tile", greatest(block, "other") * col("outer") + least(block, "other")
    )

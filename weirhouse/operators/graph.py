"""Iterative graph algorithms built on joins and aggregations. Each iteration is checkpointed to truncate lineage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from weirhouse.operators.joins import lookup_join
from weirhouse.sources.scratch import IterationCheckpoints, stage


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank (``node``, ``score``) for distinct ``nodes`` and distinct ``edges`` (``source``, ``target``).

    Scores start uniform and always sum to 1; dangling nodes distribute their score across all nodes.
    Each score is therefore the sum of its incoming contributions plus a uniform base score. The base
    score is a scalar, so each iteration only has to process the edges.
    """
    num_nodes = max(nodes.count(), 1)
    weights = edges.groupBy("source").agg((damping / count("*")).alias("weight"))
    weighted_edges = stage(lookup_join(edges, weights, "source")).table

    incoming = nodes.select("node", lit(0.0).alias("received")).limit(0)
    base_score = 1 / num_nodes
    checkpoints = IterationCheckpoints()
    for _ in range(iterations):
        scored_edges = lookup_join(
            weighted_edges, incoming.withColumnRenamed("node", "source"), "source"
        )
        contribution = col("weight") * (zeroifnull("received") + base_score)
        next_incoming = scored_edges.groupBy(col("target").alias("node")).agg(
            F.sum(contribution).alias("received")
        )
        incoming, metrics = checkpoints.stage(
            next_incoming, passed_on=F.sum("received")
        )
        base_score = (1 - (metrics["passed_on"] or 0)) / num_nodes
    return nodes.join(incoming, "node", "left").select(
        "node", (zeroifnull("received") + base_score).alias("score")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``component``, the smallest node it is connected to.

    The smallest node of each component is omitted. This is the alternating algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014). It converges quickly even on long chains and never
    increases the edge count. High-degree nodes only go through a min aggregation and a skew-tolerant join.
    """
    src_col, dst_col = edges.columns
    edges = edges.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    checkpoints = IterationCheckpoints()
    edges = checkpoints.stage(edges.where("high > low").distinct()).table
    while not _is_star_forest(edges):
        edges = checkpoints.stage(_small_star(_large_star(edges))).table
    return edges.select(col("high").alias("node"), col("low").alias("component"))


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    joined = lookup_join(edges, _min_neighbours(edges, "low"), "low")
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = lookup_join(edges, _min_neighbours(edges, "high"), "high")
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("hangs", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("hangs").alias("hangs"), count("*").alias("degree")
    )
    return nodes.where("hangs = 1 AND degree > 1").isEmpty()

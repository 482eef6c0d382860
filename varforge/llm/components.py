"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varforge.session import ensure_checkpoint_dir


def _lowest(edges: DataFrame) -> DataFrame:
    """Replace each edge's target by the lowest target of its source. Aggregation comes before the join, so
    a node with very many edges is a single row on one side and can be split on the other."""
    low = edges.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(low, "u")


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each node of ``edges (u, v)`` to the lowest node of its component, as ``(node, root)``.

    Alternates two steps until nothing changes: every node hands its higher
    neighbours to its lowest neighbour, then its lower ones. The number of edges
    never grows, and each state is checkpointed, so a lost executor costs one step.
    Loops and repeated edges are allowed; no edges give no rows. Nodes that occur in
    loops only are not listed.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = (edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
             .distinct().checkpoint())
    before = None
    while (now := _state(edges)) != before and now[0]:
        before = now
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (_lowest(both).where("v > u")
                 .select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct())
        small = _lowest(large.checkpoint())
        edges = (small.select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(small.select("u", F.col("m").alias("v")))
                 .where("u != v").distinct().checkpoint())
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))

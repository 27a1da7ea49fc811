"""Connected components of an edge list by alternating stars.

A large-star step links every larger neighbour of a node to the smallest node it knows; a small-star step does the same
with the smaller neighbours. Both keep the components and flatten them, so long chains take a number of rounds that grows
with the logarithm of their length. Each round is checkpointed, and the rounds end when only stars around the smallest
nodes are left; edges that come as such stars need none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import cut_lineage


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionAll(edges.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (both.filter("other > node").join(least, "node")
            .select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").filter("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionAll(least.toDF("high", "low")).distinct()


def _is_unfinished(edges: DataFrame) -> bool:
    """Whether a node with a smaller neighbour has any other neighbour, so that the edges are no stars yet."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("high").alias("node"), F.lit(1).alias("up")),
                                          F.struct(F.col("low").alias("node"), F.lit(0).alias("up")))).alias("end"))
    degrees = ends.groupBy("end.node").agg(F.sum("end.up").alias("smaller"), F.count(F.lit(1)).alias("all"))
    return bool(degrees.agg(F.max(F.expr("smaller > 0 and all > 1"))).first()[0])


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """``node, group_id``: group_id is the smallest node of the node's component.

    ``edges`` has columns ``a, b`` (undirected; an edge with one end only names a node); ``nodes`` (column ``node``) may
    add isolated nodes.
    """
    ends = edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    edges = cut_lineage(ends.filter("high is not null").distinct())  # read several times below, and often costly to find
    members = edges.select(F.explode(F.array("high", "low")).alias("node"))
    if nodes is not None:
        members = members.unionByName(nodes.select("node"))
    now = edges.filter("high != low")
    while _is_unfinished(now):
        now = cut_lineage(_small_star(_large_star(now)))
    labels = now.select(F.col("high").alias("node"), F.col("low").alias("group_id"))
    return members.distinct().join(labels, "node", "left").select("node", F.coalesce("group_id", "node").alias("group_id"))

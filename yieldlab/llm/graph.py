"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldlab.llm.storage import stored


def _contract(edges: DataFrame, order) -> DataFrame:
    """Each node's first one, by ``order``, among itself and its neighbours."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    first = both.groupBy("a").agg(F.min(F.struct(order(F.col("b")).alias("key"), F.col("b").alias("node"))).alias("first"))
    own: Column = order(F.col("a"))
    return first.select(F.col("a").alias("node"),
                        F.when(own < F.col("first.key"), F.col("a")).otherwise(F.col("first.node")).alias("parent"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    Each round merges every node into one neighbour and rewrites the edges between what
    is left, until none are. Rounds prefer the smallest node, which ends stars at once,
    and in turn the smallest hash, which halves chains. Groups are only ever aggregated,
    so a node with very many neighbours does no harm.
    """
    edges = stored(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
                   "edges")
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        turn = len(steps)
        order = (lambda node: F.xxhash64(node, F.lit(turn))) if turn % 2 else (lambda node: node)
        parents = stored(_contract(edges, order), "parents")
        steps.append(parents)
        ends = edges
        for end in ("a", "b"):
            ends = (ends.join(parents.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("parent", end))
        edges = stored(ends.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
                       "edges")
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = steps.pop()
    while steps:
        later = found.select(F.col("node").alias("parent"), F.col("parent").alias("root"))
        found = steps.pop().join(later, "parent", "left").select("node", F.coalesce("root", "parent").alias("parent"))
    found = stored(found, "roots")
    names = found.groupBy("parent").agg(F.min("node").alias("component"))
    return found.join(names, "parent").select("node", "component")

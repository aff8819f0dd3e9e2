"""Connected components of an undirected graph given as an edge DataFrame.

Contraction: in each round every node merges into one node of its
neighbourhood, and only edges between nodes that are still apart go into the next
round. A small component is done after a round or two, so later rounds handle
just what is left of the large ones. Node ids may be any orderable type, structs included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pkgfleet.sources.locations import materialize


def _apart(edges: DataFrame) -> DataFrame:
    """Each edge between two different nodes once, whatever its direction."""
    return edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(src, dst)`` with an edge to another one.

    ``component`` is the smallest node id of the node's component. Nodes are
    ranked by a hash that changes with the round, and each merges into the first
    of itself and its neighbours. That leaves at most three quarters of the nodes of a
    component on average, however long its chains are and however its ids are dealt.
    """
    edges = materialize(_apart(edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))))
    rounds: list[DataFrame] = []
    while not edges.isEmpty():
        salt = F.lit(len(rounds))
        ends = edges.select(F.col("a").alias("node"), F.col("b").alias("near")).union(edges.select("b", "a"))
        firsts = ends.groupBy("node").agg(F.min_by("near", F.xxhash64("near", salt)).alias("near"))
        nearer = F.xxhash64("near", salt) < F.xxhash64("node", salt)
        heads = materialize(firsts.select("node", F.when(nearer, F.col("near")).otherwise(F.col("node")).alias("head")))
        rounds.append(heads)
        for end in ("a", "b"):
            edges = edges.join(heads.withColumnRenamed("node", end), end).withColumn(end, F.col("head")).drop("head")
        edges = materialize(_apart(edges))
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    # From the last round back to the first: where each node's head ended up.
    placed = rounds.pop()
    while rounds:
        later = placed.select(F.col("node").alias("head"), F.col("head").alias("_last"))
        placed = rounds.pop().join(later, "head", "left").select("node", F.coalesce("_last", "head").alias("head"))
    placed = materialize(placed)
    names = placed.groupBy("head").agg(F.min("node").alias("component"))
    return materialize(placed.join(names, "head").select("node", "component"))

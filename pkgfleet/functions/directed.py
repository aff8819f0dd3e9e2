"""Directed graphs given as edge DataFrames: strongly connected components and tiers.

Every round is a few joins and grouped minima over all nodes at once, so work
grows with the edges and never with the pairs of nodes that reach each other.
Every round is stored, and joined by merging: a broadcast would send all labels
through the driver in each round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pkgfleet.sources.locations import materialize


def _without_dead_ends(edges: DataFrame) -> DataFrame:
    """Edges whose two nodes both have edges in and out; a cycle never loses any."""
    size, before = edges.count(), None
    while size != before:
        entered, left = edges.select(F.col("dst").alias("src")).distinct(), edges.select(F.col("src").alias("dst")).distinct()
        edges = materialize(edges.join(entered.hint("merge"), "src", "left_semi").join(left.hint("merge"), "dst", "left_semi"))
        size, before = edges.count(), size
    return edges


def _extremes(edges: DataFrame) -> DataFrame:
    """``(node, above, below)``: the first node that reaches each node, and the first it reaches, itself included.

    Nodes are ranked by hash, so that each pass splits the graph about evenly whatever the ids.
    """
    rank = F.struct(F.xxhash64("node").alias("h"), F.col("node").alias("id"))
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    labels = materialize(nodes.select("node", rank.alias("above"), rank.alias("below")))
    none = F.lit(None).cast(labels.schema["above"].dataType)
    while True:
        down = edges.join(labels.withColumnRenamed("node", "src").hint("merge"), "src").select(F.col("dst").alias("node"), "above", none.alias("below"))
        up = edges.join(labels.withColumnRenamed("node", "dst").hint("merge"), "dst").select(F.col("src").alias("node"), none.alias("above"), "below")
        offers = labels.unionByName(down).unionByName(up)
        step = materialize(offers.groupBy("node").agg(F.min("above").alias("above"), F.min("below").alias("below")))
        settled = step.join(labels.hint("merge"), ["node", "above", "below"], "left_anti").isEmpty()
        labels = step
        if settled:
            return labels


def strong_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for nodes of ``edges(src, dst)`` that reach each other; ``component`` is their smallest node.

    Nodes on no cycle of two or more nodes may be absent. A node whose first
    reaching and first reached node are the same belongs to that node's
    component; edges between nodes that differ in either lie on no cycle.
    """
    edges = _without_dead_ends(materialize(edges.where("src != dst").select("src", "dst").distinct()))
    found = [edges.select(F.col("src").alias("node"), F.col("src").alias("_root")).limit(0)]
    while not edges.isEmpty():
        labels = _extremes(edges)
        found.append(labels.where("above = below").select("node", F.col("above.id").alias("_root")))
        src, dst = (labels.where("above != below").select(F.col("node").alias(x), "above", "below") for x in ("src", "dst"))
        edges = edges.join(src.hint("merge"), "src").join(dst.hint("merge"), ["dst", "above", "below"]).select("src", "dst")
        edges = _without_dead_ends(materialize(edges))
    members = reduce(DataFrame.unionByName, found)
    names = members.groupBy("_root").agg(F.min("node").alias("component"))
    return members.join(names, "_root").select("node", "component")


def tiers(edges: DataFrame) -> DataFrame:
    """``(node, tier)`` for nodes of an acyclic ``edges(src, dst)``: 1 without edges out, else one above its highest ``dst``."""
    edges = materialize(edges)
    levels = materialize(edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct().withColumn("tier", F.lit(1)))
    while True:
        raised = edges.join(levels.withColumnRenamed("node", "dst").hint("merge"), "dst").select(F.col("src").alias("node"), (F.col("tier") + 1).alias("tier"))
        step = materialize(levels.unionByName(raised).groupBy("node").agg(F.max("tier").alias("tier")))
        settled = step.join(levels.hint("merge"), ["node", "tier"], "left_anti").isEmpty()
        levels = step
        if settled:
            return levels

"""Link documents whose word shingles overlap, and find the groups they form.

A grouped prefix join. Every document becomes the set of its shingles; equal
sets are collapsed into one class. All shingles follow one global order, rare
ones first (frequencies come from a sketch of the whole corpus), and two sets
can only reach the threshold if they share a shingle in a short prefix of that
order. Then:

1. Classes with the same size and the same shared prefix form one group.
2. Each member is compared with its group's head, and each head with the pivot
   of every prefix shingle it holds: the set with the fewest rare shingles
   there. That links nearly everything that can be linked, with a number of
   comparisons in proportion to the prefixes instead of the pairs.
3. Pairs of groups that share a prefix shingle, may reach the threshold by size
   and position, and still lie in different components are expanded to their
   members and verified. No link between two components is missed.

Every comparison intersects whole shingle sets, unless a short bitmap of each
already shows that they differ in too many shingles. The links returned connect each
component; further links inside a component are not listed, since a group of
``k`` near copies has up to ``k * k / 2`` of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pkgfleet.functions.components import connected_components
from pkgfleet.llm.sketch import cells_for, count_keys, estimate, text_bytes
from pkgfleet.llm.storage import given_id, rank_id, stored
from pkgfleet.llm.words import LOWER, Slices, blocks, find_words, word_hashes


#: Bits of the bitmap that bounds from below in how many shingles two sets differ.
PARITY_BITS = 1024


class JaccardJoin(NamedTuple):
    """``members(id, n_shingles, component)`` has a row for each document, ``links(left, right)`` ids that are linked."""

    members: DataFrame
    links: DataFrame


def _shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, shingles, bounds)``: the distinct shingle hashes of each row, in ascending order."""
    for first, end, data, bounds in blocks(column):
        data = LOWER[data]
        starts, ends, rows = find_words(data, bounds)
        words = np.searchsorted(rows, np.arange(end - first + 1))
        last = words[rows + 1]
        at = np.arange(len(rows))
        # A row with fewer words than a shingle is one shingle as a whole.
        whole = at + size <= last
        whole |= (at == words[rows]) & (last - at < size)
        at = at[whole]
        shingles = Slices(word_hashes(data, starts, ends)).hash(at, np.minimum(at + size, last[whole]))
        owner = rows[whole]
        order = np.lexsort((shingles, owner))
        shingles, owner = shingles[order], owner[order]
        new = np.ones(len(shingles), dtype=bool)
        new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
        shingles, owner = shingles[new], owner[new]
        yield first, shingles, np.searchsorted(owner, np.arange(end - first + 1))


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _parity(shingles: np.ndarray) -> np.ndarray:
    """Whether each bit is the hash of an odd number of shingles; a shingle in only one of two sets flips one bit."""
    odd = np.bincount((shingles & np.uint64(PARITY_BITS - 1)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _signatures(docs: DataFrame, size: int, percent: int, most_cells: int) -> DataFrame:
    """``(_id, n, digest, prefix, parity)`` for each row of ``docs(_id, _text)``."""

    def keys(column: pa.Array) -> Iterator[np.ndarray]:
        for _, shingles, _ in _shingle_sets(column, size):
            yield shingles

    width = cells_for(text_bytes(docs, "_text"), 32, most_cells)
    table = count_keys(docs, "_text", keys, width, 1, "uint32")
    # Only counts well above what a cell holds by chance tell shingles apart.
    usual = max(1.0, float(table.mean(dtype=np.float64)))
    sketch = docs.sparkSession.sparkContext.broadcast(table)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, shingles, bounds in _shingle_sets(batch.column(1), size):
                level = np.log2(np.maximum(estimate(sketch.value, shingles) / usual, 1)).astype(np.int64)
                sizes, digests, prefixes, parities = np.diff(bounds), [], [], []
                for lo, hi in zip(bounds[:-1], bounds[1:]):
                    n = hi - lo
                    reach = n - -(-percent * n // 100) + 1 if n else 0
                    order = np.lexsort((shingles[lo:hi], level[lo:hi]))[:reach]
                    prefixes.append(shingles[lo:hi][order].view(np.int64))
                    digests.append(_digest(shingles[lo:hi]) if n else None)
                    parities.append(_parity(shingles[lo:hi]))
                yield pa.record_batch(
                    {
                        "_id": batch.column(0).slice(first, len(sizes)),
                        "n": sizes.astype(np.int32),
                        "digest": pa.array(digests, pa.binary()),
                        "prefix": pa.array(prefixes, pa.list_(pa.int64())),
                        "parity": pa.array(parities, pa.list_(pa.int64())),
                    }
                )

    return docs.mapInArrow(sign, "_id long, n int, digest binary, prefix array<long>, parity array<long>")


def _sets(docs: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """``(node, shingles)`` for ``nodes(node, _id, digest)``, from the texts."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, shingles, bounds in _shingle_sets(batch.column(2), size):
                rows = [
                    (batch.column(0)[first + i].as_py(), shingles[lo:hi].view(np.int64))
                    for i, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:]))
                    if _digest(shingles[lo:hi]) == batch.column(1)[first + i].as_py()
                ]
                yield pa.record_batch(
                    {
                        "node": pa.array([x for x, _ in rows], pa.int64()),
                        "shingles": pa.array([x for _, x in rows], pa.list_(pa.int64())),
                    }
                )

    texts = docs.join(nodes, "_id").select("node", "digest", "_text")
    # Several rows may have the id and the text.
    return texts.mapInArrow(expand, "node long, shingles array<long>").dropDuplicates(["node"])


def _enough(common: Column, n1: Column, n2: Column, percent: int) -> Column:
    """``common / union >= percent / 100`` in whole numbers."""
    return (100 + percent) * common.cast("long") >= percent * (n1.cast("long") + n2)


def _may_link(x: str, y: str, percent: int) -> Column:
    """By sizes, and by what can still follow a shared shingle at both positions."""
    n1, n2 = F.col(f"{x}.n"), F.col(f"{y}.n")
    return _enough(F.least(n1 - F.col(f"{x}.pos"), n2 - F.col(f"{y}.pos")), n1, n2, percent)


def _near(x: str, y: str, percent: int) -> Column:
    """Whether two sets may reach the threshold by their bitmaps: none that does is lost."""
    bits = F.zip_with(f"{x}.parity", f"{y}.parity", lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    differ = F.aggregate(bits, F.lit(0), lambda total, x: total + x)
    return (100 + percent) * differ <= (100 - percent) * (F.col(f"{x}.n").cast("long") + F.col(f"{y}.n"))


def _similar(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The ``(src, dst)`` among ``pairs`` that may reach the threshold by their bitmaps."""
    left, right = (classes.select(F.col("node").alias(x), F.struct("n", "parity").alias(f"_{x}")) for x in ("src", "dst"))
    return pairs.join(left, "src").join(right, "dst").where(_near("_src", "_dst", percent)).select("src", "dst")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``(src, dst)`` among ``pairs`` whose sets reach the threshold."""
    left = sets.select(F.col("node").alias("src"), F.col("shingles").alias("a"))
    right = sets.select(F.col("node").alias("dst"), F.col("shingles").alias("b"))
    common = F.size(F.array_intersect("a", "b"))
    return (
        pairs.join(left, "src").join(right, "dst").where(_enough(common, F.size("a"), F.size("b"), percent)).select("src", "dst")
    )


def _components(links: DataFrame, node: str, component: str) -> DataFrame:
    return connected_components(links).select(F.col("node").alias(node), F.col("component").alias(component))


def ngram_jaccard_join(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80, most_cells: int = 1 << 23
) -> JaccardJoin:
    """Link texts whose sets of ``size``-word shingles have a Jaccard similarity of at least ``percent`` / 100.

    Only A-Z are lower-cased. A text with fewer words is one shingle; a text
    without words (or null) has none and is linked with nothing: its component is
    its own id. Repeated rows and equal texts share a component. A component is
    named by its smallest id; rows without an id rank last and get a null
    component only if no member has an id. Other columns are ignored.
    """
    texts = docs.select(rank_id(id_col).alias("_id"), F.col(text_col).alias("_text"))
    signed = stored(_signatures(texts, size, percent, most_cells), "signatures")
    classes = stored(
        signed.where("n > 0")
        .groupBy("digest")
        .agg(F.min("_id").alias("_id"), F.first("n").alias("n"), F.first("prefix").alias("prefix"), F.first("parity").alias("parity"))
        .withColumn("node", F.monotonically_increasing_id()),
        "classes",
    )
    prefixes = classes.select("node", "n", F.size("prefix").alias("reach"), F.posexplode("prefix").alias("pos", "shingle"))
    # Most shingles are held once: only their counts are shuffled, and only the others keep their holders.
    shared = stored(prefixes.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1").select("shingle"), "shared")
    held = stored(prefixes.join(shared.hint("merge"), "shingle"), "holders")
    # Equal sizes and equal shared prefixes: one group, headed by its smallest node.
    by_node = stored(
        held.groupBy("node", "n").agg(
            (F.first("reach") - F.count(F.lit(1))).alias("rare"), F.sort_array(F.collect_list(F.struct("pos", "shingle"))).alias("prefix")
        ),
        "prefixes",
    )
    heads = by_node.groupBy("n", "prefix").agg(F.min("node").alias("head"))
    grouped = stored(by_node.join(heads, ["n", "prefix"]).select("node", "head"), "groups")
    groups = by_node.join(grouped.where("node = head"), "node").select("head", "n", "rare", F.inline("prefix"))
    # A document's pivots are the same one for most of its shingles: the least altered of its near copies.
    pivots = groups.groupBy("shingle").agg(F.min(F.struct("rare", "head", "n", "pos")).alias("pivot"))
    groups = stored(groups.drop("rare").join(pivots, "shingle"), "group-prefixes")
    ids = classes.select("node", "_id", "digest")

    def verified(pairs: DataFrame) -> DataFrame:
        pairs = stored(_similar(pairs, classes, percent), "similar-pairs")
        nodes = pairs.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
        sets = stored(_sets(texts, stored(ids.join(nodes, "node"), "compared"), size), "shingle-sets")
        return stored(_verified(pairs, sets, percent), "links")

    within = grouped.where("node != head").select(F.col("node").alias("src"), F.col("head").alias("dst"))
    across = groups.alias("x").where((F.col("x.head") != F.col("pivot.head")) & _may_link("x", "pivot", percent))
    across = across.select(F.col("head").alias("src"), F.col("pivot.head").alias("dst"))
    near = verified(stored(within.union(across).distinct(), "near-pairs"))

    label = stored(
        grouped.join(_components(near, "node", "part"), "node", "left").withColumn("part", F.coalesce("part", "node")), "parts"
    )
    # Members of one group in one component act as one; most of a shingle's holders are in its main component.
    cells = groups.drop("pivot").join(label.select("head", "part").distinct(), "head").select("shingle", "pos", "n", "head", "part")
    counts = cells.groupBy("shingle", "part").agg(F.count(F.lit(1)).alias("size"))
    main = counts.groupBy("shingle").agg(F.max_by("part", F.struct("size", "part")).alias("main"), F.count(F.lit(1)).alias("parts"))
    # A cell that stands for one class has its bitmap, which rules out most pairs at once.
    alone = label.groupBy("head", "part").agg(F.min("node").alias("node"), F.count(F.lit(1)).alias("members")).where("members = 1")
    bitmaps = alone.join(classes.select("node", "parity"), "node").select("head", "part", "parity")
    split = stored(cells.join(main.where("parts > 1"), "shingle").join(bitmaps, ["head", "part"], "left"), "split-prefixes")
    apart = (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.part") != F.col("y.part")) & _may_link("x", "y", percent)
    group_pairs = (
        split.where("part != main")
        .alias("x")
        .join(split.alias("y"), apart & F.coalesce(_near("x", "y", percent), F.lit(True)))
        .select(
            F.col("x.head").alias("head1"), F.col("x.part").alias("part1"), F.col("y.head").alias("head2"), F.col("y.part").alias("part2")
        )
        .distinct()
    )
    expanded = (
        group_pairs.join(label.select(F.col("node").alias("n1"), F.col("head").alias("head1"), F.col("part").alias("part1")), ["head1", "part1"])
        .join(label.select(F.col("node").alias("n2"), F.col("head").alias("head2"), F.col("part").alias("part2")), ["head2", "part2"])
        .select(F.least("n1", "n2").alias("src"), F.greatest("n1", "n2").alias("dst"))
        .distinct()
    )
    expanded = stored(expanded, "far-pairs")
    links = near if expanded.isEmpty() else near.union(verified(expanded))
    joined = _components(links, "node", "component")
    placed = classes.select("digest", "node", "_id").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = placed.groupBy("component").agg(F.min("_id").alias("name"))
    named = placed.join(names, "component").select("digest", "name")
    members = signed.select("_id", "n", "digest").join(named, "digest", "left")
    names = classes.select("node", given_id("_id").alias("id"))
    return JaccardJoin(
        members.select(
            given_id("_id").alias("id"),
            F.col("n").cast("long").alias("n_shingles"),
            given_id(F.coalesce("name", "_id")).alias("component"),
        ),
        links.join(names.select(F.col("node").alias("src"), F.col("id").alias("left")), "src")
        .join(names.select(F.col("node").alias("dst"), F.col("id").alias("right")), "dst")
        .select("left", "right"),
    )

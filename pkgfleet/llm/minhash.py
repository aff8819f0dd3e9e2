"""Near duplicates by a Hamming join of MinHash signatures.

A document's signature has 63 positions: for each of as many hash functions, 8 bits of
the smallest hash among its shingles. Two documents differ in a position about as often as
a shingle of theirs is not shared. Signatures are cut into nine chunks of
seven positions. If two differ in at most 17 positions, some chunk differs in at
most one of its seven; so each chunk yields seven keys, each leaving out one position, and every such pair
has a key in common. Pairs further apart are found as well whenever one chunk comes that close:
at a similarity of 0.8 all but 1 in 2,000.

Documents with a common key are compared by their whole shingle sets:

1. Equal sets are one class, represented by one document.
2. Every class is compared with the first holder of each of its keys, which puts
   nearly all near copies in one component.
3. Holders of one key that still lie in different components are compared with each other.

No whole sets are compared where signatures or bitmaps already show that two differ in too many shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pkgfleet.functions.components import connected_components
from pkgfleet.llm.shingles import differing_bits, full_sets, overlapping, parity, set_digest, shingle_sets
from pkgfleet.llm.storage import given_id, rank_id, stored
from pkgfleet.llm.words import mix

CHUNKS, CHUNK = 9, 7
#: Signatures with more different bits are never similar: expected are 50 at a similarity of 0.8, with a standard deviation of 14, and 240 for unrelated texts.
FAR_BITS = 136

_FACTORS = mix(np.arange(1, CHUNKS * CHUNK + 1, dtype=np.uint64)) | np.uint64(1)


def signatures(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of ``CHUNKS * CHUNK`` bytes and a zero for each set; none is empty."""
    out = np.zeros((len(bounds) - 1, CHUNKS * CHUNK + 1), dtype=np.uint8)
    for at, factor in enumerate(_FACTORS):
        out[:, at] = mix(np.minimum.reduceat(shingles * factor, bounds[:-1])) >> np.uint64(56)
    return out


def chunk_keys(signed: np.ndarray) -> Iterator[np.ndarray]:
    """For each chunk and each position left out: one key for each signature, made of the chunk's other positions."""
    parts = signed[:, :-1].reshape(-1, CHUNKS, CHUNK).astype(np.int64)
    for chunk in range(CHUNKS):
        for left_out in range(CHUNK):
            key = np.full(len(signed), chunk * CHUNK + left_out, dtype=np.int64)
            for at in range(CHUNK):
                if at != left_out:
                    key = key << 8 | parts[:, chunk, at]
            yield key


def _signed(docs: DataFrame, size: int) -> DataFrame:
    """``(_id, n, digest, signature, parity)`` for each row of ``docs(_id, _text)``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, shingles, bounds in shingle_sets(batch.column(1), size):
                n = np.diff(bounds)
                sets = [shingles[lo:hi] for lo, hi in zip(bounds, bounds[1:])]
                found = iter(signatures(shingles, np.append(bounds[:-1][n > 0], len(shingles))).view(np.int64) if n.any() else ())
                yield pa.record_batch(
                    {
                        "_id": batch.column(0).slice(first, len(n)),
                        "n": n.astype(np.int64),
                        "digest": pa.array([set_digest(x) if len(x) else None for x in sets], pa.binary()),
                        "signature": pa.array([next(found) if x else None for x in n], pa.list_(pa.int64())),
                        "parity": pa.array([parity(x) for x in sets], pa.list_(pa.int64())),
                    }
                )

    return docs.mapInArrow(sign, "_id long, n long, digest binary, signature array<long>, parity array<long>")


def _keys(classes: DataFrame) -> DataFrame:
    """``(key, node)`` for each class."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signed = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1).view(np.uint8)
            for key in chunk_keys(signed):
                yield pa.record_batch([pa.array(key), batch.column(0)], names=["key", "node"])

    return classes.select("node", "signature").mapInArrow(expand, "key long, node long")


def _near(x: str, y: str, percent: int) -> Column:
    """Whether two classes may be similar by their signatures, and by their bitmaps, which never rule out a similar pair."""
    differ = differing_bits(F.col(f"{x}.parity"), F.col(f"{y}.parity"))
    by_bitmap = (100 + percent) * differ <= (100 - percent) * (F.col(f"{x}.n") + F.col(f"{y}.n"))
    return by_bitmap & (differing_bits(F.col(f"{x}.signature"), F.col(f"{y}.signature")) <= FAR_BITS)


def _listed_here(key: Column, a: Column, b: Column) -> Column:
    """Whether two signatures that share ``key`` are to be paired there.

    Signatures that agree in a whole chunk share all its keys; they are paired at the first one only.
    """
    left_out = F.shiftright(key, 8 * (CHUNK - 1)).cast("int")
    word, byte = (left_out / 8).cast("int"), 8 * (left_out % 8)
    differ = F.call_function("shiftright", F.get(a, word).bitwiseXOR(F.get(b, word)), byte).bitwiseAND(F.lit(255)) != 0
    return (left_out % CHUNK == 0) | differ


def minhash_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 2, percent: int = 80) -> DataFrame:
    """``(id, n_shingles, component)`` for each row: which near copies it belongs to.

    Texts are linked when their sets of ``size``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100, confirmed on the whole sets; signatures are made for 80 and more. Only
    A-Z are lower-cased. A text with fewer words is one shingle; one without words (or
    null) is linked with nothing. Repeated rows and equal texts share a component. It is named
    by its smallest id; rows without an id rank last, and the name is null only if
    no member has an id. Other columns are ignored.
    """
    texts = docs.select(rank_id(id_col).alias("_id"), F.col(text_col).alias("_text"))
    signed = stored(_signed(texts, size), "signatures")
    classes = stored(
        signed.where("n > 0")
        .groupBy("digest")
        .agg(F.min("_id").alias("_id"), *(F.first(x).alias(x) for x in ("n", "signature", "parity")))
        .withColumn("node", F.monotonically_increasing_id()),
        "classes",
    )
    keys = _keys(classes)
    # Most keys have one holder: only their counts are shuffled.
    firsts = keys.groupBy("key").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("holders")).where("holders > 1")
    shared = stored(keys.join(firsts.drop("holders").hint("merge"), "key"), "shared-keys")

    def linked(pairs: DataFrame) -> DataFrame:
        pairs = stored(pairs, "pairs")
        nodes = pairs.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
        sets = stored(full_sets(texts, classes.select("node", "_id", "digest").join(nodes, "node"), size), "shingle-sets")
        return stored(overlapping(pairs, sets, percent), "links")

    marks = classes.select("node", F.struct("n", "signature", "parity").alias("marks"))
    pairs = shared.where("node != first").select(F.col("first").alias("src"), F.col("node").alias("dst")).distinct()
    src, dst = (marks.select(F.col("node").alias(x), F.col("marks").alias(f"_{x}")) for x in ("src", "dst"))
    links = linked(pairs.join(src, "src").join(dst, "dst").where(_near("_src", "_dst", percent)).select("src", "dst"))

    parts = connected_components(links)
    placed = shared.join(parts, "node", "left").select("key", "node", F.coalesce("component", "node").alias("part"))
    counts = placed.groupBy("key", "part").agg(F.count(F.lit(1)).alias("size"))
    main = counts.groupBy("key").agg(F.max_by("part", F.struct("size", "part")).alias("main"), F.count(F.lit(1)).alias("parts"))
    split = stored(placed.join(main.where("parts > 1"), "key").join(marks, "node"), "split-keys")
    x, y = split.where("part != main").alias("x"), split.alias("y")
    apart = (F.col("x.key") == F.col("y.key")) & (F.col("x.part") != F.col("y.part"))
    apart &= _listed_here(F.col("x.key"), F.col("x.marks.signature"), F.col("y.marks.signature")) & _near("x.marks", "y.marks", percent)
    rest = x.join(y, apart).select(F.least("x.node", "y.node").alias("src"), F.greatest("x.node", "y.node").alias("dst")).distinct()
    rest = stored(rest.join(pairs, ["src", "dst"], "left_anti"), "further-pairs")
    if not rest.isEmpty():
        parts = connected_components(links.union(linked(rest)))
    named = classes.select("digest", "node", "_id").join(parts, "node", "left").withColumn("part", F.coalesce("component", "node"))
    names = named.groupBy("part").agg(F.min("_id").alias("name"))
    members = signed.select("_id", "n", "digest").join(named.join(names, "part").select("digest", "name"), "digest", "left")
    return members.select(given_id("_id").alias("id"), F.col("n").alias("n_shingles"), given_id(F.coalesce("name", "_id")).alias("component"))

"""Sets of word shingles: runs of a few words, as 64-bit hashes, and the overlap of whole sets."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pkgfleet.llm.words import BLOCK_BYTES, IS_SPACE, LOWER, Slices, blocks, find_words, word_hashes

#: Bits of the bitmap that bounds from below in how many shingles two sets differ.
PARITY_BITS = 1024


def _word_keys(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every word with A-Z lower-cased; a long text is read in pieces cut at a gap."""
    hashes, owners, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while at < len(data):
        end = at + BLOCK_BYTES if len(bounds) == 2 else len(data)
        while end < len(data) and not IS_SPACE[data[end]]:
            gap = np.flatnonzero(IS_SPACE[data[end : end + BLOCK_BYTES]])
            end = end + int(gap[0]) if len(gap) else end + BLOCK_BYTES
        piece = LOWER[data[at:end]]
        starts, ends, rows = find_words(piece, bounds if len(bounds) > 2 else np.array([0, len(piece)]))
        hashes.append(word_hashes(piece, starts, ends))
        owners.append(rows)
        at = end
    return np.concatenate(hashes), np.concatenate(owners)


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, shingles, bounds)``: the distinct shingle hashes of each row, in ascending order.

    A row with fewer words than a shingle is one shingle as a whole.
    """
    for first, end, data, bounds in blocks(column):
        hashes, rows = _word_keys(data, bounds)
        words = np.searchsorted(rows, np.arange(end - first + 1))
        last = words[rows + 1]
        at = np.arange(len(rows))
        whole = at + size <= last
        whole |= (at == words[rows]) & (last - at < size)
        at = at[whole]
        shingles, owner = Slices(hashes).hash(at, np.minimum(at + size, last[whole])), rows[whole]
        order = np.lexsort((shingles, owner)) if end > first + 1 else np.argsort(shingles)
        shingles, owner = shingles[order], owner[order]
        new = np.ones(len(shingles), dtype=bool)
        new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
        shingles, owner = shingles[new], owner[new]
        yield first, shingles, np.searchsorted(owner, np.arange(end - first + 1))


def set_digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def full_sets(texts: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """``(node, shingles)`` for ``nodes(node, _id, digest)``, from ``texts(_id, _text)``."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, shingles, bounds in shingle_sets(batch.column(2), size):
                rows = [
                    (batch.column(0)[first + i].as_py(), shingles[lo:hi].view(np.int64))
                    for i, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:]))
                    if set_digest(shingles[lo:hi]) == batch.column(1)[first + i].as_py()
                ]
                yield pa.record_batch(
                    {
                        "node": pa.array([x for x, _ in rows], pa.int64()),
                        "shingles": pa.array([x for _, x in rows], pa.list_(pa.int64())),
                    }
                )

    found = texts.join(nodes, "_id").select("node", "digest", "_text")
    # Several rows may have the id and the text.
    return found.mapInArrow(expand, "node long, shingles array<long>").dropDuplicates(["node"])


def parity(shingles: np.ndarray) -> np.ndarray:
    """Whether each of ``PARITY_BITS`` bits is the hash of an odd number of shingles; a shingle in only one of two sets flips one bit."""
    odd = np.bincount((shingles & np.uint64(PARITY_BITS - 1)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def differing_bits(a: Column, b: Column) -> Column:
    """In how many bits two arrays of longs differ."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, x: total + x)


def enough(common: Column, n1: Column, n2: Column, percent: int) -> Column:
    """``common / union >= percent / 100`` in whole numbers."""
    return (100 + percent) * common.cast("long") >= percent * (n1.cast("long") + n2)


def overlapping(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``(src, dst)`` among ``pairs`` whose whole sets reach the threshold."""
    left = sets.select(F.col("node").alias("src"), F.col("shingles").alias("a"))
    right = sets.select(F.col("node").alias("dst"), F.col("shingles").alias("b"))
    common = F.size(F.array_intersect("a", "b"))
    return pairs.join(left, "src").join(right, "dst").where(enough(common, F.size("a"), F.size("b"), percent)).select("src", "dst")

"""Ranked search: the documents whose weighted terms match a query best.

A document is a sparse vector with one entry for each term, which grows with
the term's share of the text; a query holds the weight of each of its terms, which is
higher for rare terms. The score is their inner product, in whole numbers.

Spark projects all documents onto the queries' terms and counts documents per
term. Every task then builds ball trees over its documents, a few thousand at a
time: similar documents share a subtree, and of each subtree the centroid and the
radius are known, as a whole and for each term. An inner product with any document in it exceeds that with
the centroid by the query's length times the radius at most, and by the product with the
terms' radii at most. A query opens the subtrees with the highest bounds first and stops
at the first whose bound is below its results so far. Bounds are rounded up, so no
result is lost; documents in a leaf get exact scores.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pkgfleet.llm.storage import given_id, rank_id, stored
from pkgfleet.llm.words import LOWER, blocks, find_words, mix, word_hashes

TREE_ROWS, LEAF_ROWS = 2048, 8
#: Text of the queries that are searched in one pass over the documents.
PASS_BYTES = 1 << 17

# Terms are runs of letters, digits and anything beyond ASCII; all else becomes a blank.
_TERMS = LOWER.copy()
_TERMS[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = 0x20


def _terms(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, number of rows, hashes, rows)`` of all terms."""
    for first, end, data, bounds in blocks(column):
        data = _TERMS[data]
        starts, ends, rows = find_words(data, bounds)
        yield first, end - first, word_hashes(data, starts, ends), rows


class BallTree:
    """Non-negative sparse vectors in a binary tree whose nodes cover runs of them.

    ``bounds`` delimits each vector's ``terms`` and ``values``; none is empty. Distances are taken after
    each term's entry is multiplied by its ``scale``.
    """

    def __init__(self, ids: np.ndarray, bounds: np.ndarray, terms: np.ndarray, values: np.ndarray, scale: np.ndarray):
        self.scale = scale
        near = values * scale[terms]
        # Vectors are split along random directions.
        signs = 1.0 - 2 * (mix(np.arange(8 * len(scale), dtype=np.uint64)) & np.uint64(1)).reshape(8, -1)
        places = np.column_stack([np.add.reduceat(near * line[terms], bounds[:-1]) for line in signs])
        order, runs = np.arange(len(ids)), [(0, len(ids))]
        for lo, hi in runs:  # grows while it is read: children follow their parents
            if hi - lo > LEAF_ROWS:
                here, middle = places[order[lo:hi]], (hi - lo) // 2
                order[lo:hi] = order[lo:hi][np.argpartition(here[:, here.var(axis=0).argmax()], middle)]
                runs += [(lo, lo + middle), (lo + middle, hi)]
        sizes = np.diff(bounds)[order]
        self.bounds = np.concatenate([[0], np.cumsum(sizes)])
        entries = np.repeat(bounds[:-1][order] - self.bounds[:-1], sizes) + np.arange(len(terms))
        self.ids, self.terms, self.values = ids[order], terms[entries], values[entries]
        self.runs, self.children = runs, {}
        near = near[entries]
        norms = np.add.reduceat(near**2, self.bounds[:-1])
        self.centroids, self.excess = np.zeros((len(runs), len(scale))), np.zeros((len(runs), len(scale)))
        self.radii, free = np.zeros(len(runs)), 1
        for node, (lo, hi) in enumerate(runs):
            a, b = self.bounds[lo], self.bounds[hi]
            center = np.bincount(self.terms[a:b], near[a:b], len(scale)) / (hi - lo)
            products = np.add.reduceat(near[a:b] * center[self.terms[a:b]], self.bounds[lo:hi] - a)
            squares = norms[lo:hi] - 2 * products + center @ center
            np.maximum.at(self.excess[node], self.terms[a:b], near[a:b])
            self.excess[node] -= center
            # Rounding errors stay far below a billionth of the terms of this sum.
            self.centroids[node], self.radii[node] = center, math.sqrt(max(squares.max(), 0) + 1e-9 * (norms[lo:hi].max() + center @ center))
            if hi - lo > LEAF_ROWS:
                self.children[node], free = (free, free + 1), free + 2

    def search(self, terms: np.ndarray, weights: np.ndarray, dense: np.ndarray, best: list, k: int) -> int:
        """Put the ``k`` best ``(score, -id)`` into the heap ``best``; ``dense`` holds the weights by term. Returns how many vectors were scored."""
        query = weights / self.scale[terms]
        beyond = np.minimum(self.excess[:, terms] @ query, math.sqrt(query @ query) * self.radii)
        bounds = (self.centroids[:, terms] @ query + beyond) * (1 + 1e-9) + 1
        ahead, scored = [(-bounds[0], 0)], 0
        while ahead:
            bound, node = heapq.heappop(ahead)
            if len(best) == k and -bound < best[0][0]:
                break
            if node in self.children:
                for child in self.children[node]:
                    heapq.heappush(ahead, (-bounds[child], child))
                continue
            lo, hi = self.runs[node]
            a, b = self.bounds[lo], self.bounds[hi]
            scores = np.add.reduceat(dense[self.terms[a:b]] * self.values[a:b], self.bounds[lo:hi] - a)
            scored += hi - lo
            for at in np.flatnonzero(scores >= (best[0][0] if len(best) == k else 1)):
                found = (int(scores[at]), -int(self.ids[lo + at]))
                if len(best) < k:
                    heapq.heappush(best, found)
                else:
                    heapq.heappushpop(best, found)
        return scored


def _projected(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``(_id, n, terms, counts)``: each document's number of terms, and which of the vocabulary it holds how often."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n_rows, hashes, rows in _terms(batch.column(1)):
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[at] == hashes
                pairs, counts = np.unique(rows[known] * len(vocabulary) + at[known], return_counts=True)
                bounds = np.searchsorted(pairs, np.arange(n_rows + 1) * len(vocabulary)).astype(np.int32)
                yield pa.record_batch(
                    {
                        "_id": batch.column(0).slice(first, n_rows),
                        "n": np.bincount(rows, minlength=n_rows),
                        "terms": pa.ListArray.from_arrays(bounds, (pairs % len(vocabulary)).astype(np.int32)),
                        "counts": pa.ListArray.from_arrays(bounds, counts.astype(np.int32)),
                    }
                )

    return docs.mapInArrow(project, "_id long, n long, terms array<int>, counts array<int>")


def _weights(rows: DataFrame, size: int, n_docs: int) -> np.ndarray:
    """Each term's weight, from the number of documents that hold it."""
    held = np.zeros(size, dtype=np.int64)
    for term, n in rows.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row a query term
        held[term] = n
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()], dtype=np.int64)


def _search_pass(docs: DataFrame, queries: list, k: int) -> DataFrame:
    """``(_item, _id, score)``: for each of ``queries``, the best documents of every task."""
    hashed = [np.unique(np.concatenate([h for _, _, h, _ in _terms(pa.array([q.text]))])) for q in queries]
    vocabulary = np.unique(np.concatenate(hashed))
    rows = stored(_projected(docs, vocabulary), "projected")
    n_docs, n_terms = rows.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = _weights(rows, len(vocabulary), n_docs)
    # Rare terms tell documents apart: their entries count most in distances.
    scale = np.maximum(weights, 1).astype(np.float64)
    sought = [(q._item, np.searchsorted(vocabulary, h)) for q, h in zip(queries, hashed)]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list] = [[] for _ in sought]
        dense = np.zeros(len(vocabulary), dtype=np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, TREE_ROWS):
                ids, n, terms, counts = batch.slice(at, TREE_ROWS).columns
                sizes = terms.value_lengths().to_numpy()
                terms, counts = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
                # Short texts come first: a term weighs more in them.
                length = 10 + 90 * n.to_numpy() * n_docs // n_terms
                values = 1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(length, sizes))
                tree = BallTree(ids.to_numpy(), np.concatenate([[0], np.cumsum(sizes)]), terms, values, scale)
                for heap, (_, query) in zip(best, sought):
                    dense[query] = weights[query]
                    tree.search(query, weights[query], dense, heap, k)
                    dense[query] = 0
        found = [(item, -i, score) for heap, (item, _) in zip(best, sought) for score, i in heap]
        if found:
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*found)], names=["_item", "_id", "score"])

    return rows.where(F.size("terms") > 0).mapInArrow(search, "_item long, _id long, score long")


def ranked_search(
    docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text", query_text: str = "text", k: int = 10
) -> DataFrame:
    """``queries`` plus ``rank``, ``doc_id`` and ``score``: a row for each of the ``k`` best documents of each query.

    Terms are runs of letters, digits and characters beyond ASCII; only A-Z are
    lower-cased. Documents without any of the query's terms are no result, and a
    query without results has no row. Equal scores rank by ascending id, rows without
    an id last. Repeated rows of either table count one by one. Columns of ``queries`` named like the
    added ones are replaced. Queries are searched in passes of about ``PASS_BYTES``
    of their text; each pass reads all documents.
    """
    docs = docs.select(rank_id(id_col).alias("_id"), F.col(text_col).alias("_text"))
    items = queries.drop("rank", "doc_id", "score").select(F.struct("*").alias("item"), F.coalesce(F.col(query_text), F.lit("")).alias("text"))
    items = stored(items.withColumn("_item", F.monotonically_increasing_id()), "queries")
    passes = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES
    found = docs.sparkSession.createDataFrame([], "_item long, _id long, score long")
    for at in range(passes):
        part = items.where(F.pmod(F.hash("_item"), F.lit(passes)) == at).select("_item", "text").collect()
        part = [q for q in part if any(len(h) for _, _, h, _ in _terms(pa.array([q.text])))]
        if part:
            found = found.union(stored(_search_pass(docs, part, k), "found"))
    order = Window.partitionBy("_item").orderBy(F.desc("score"), "_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return items.join(ranked, "_item").select("item.*", "rank", given_id("_id").alias("doc_id"), "score")

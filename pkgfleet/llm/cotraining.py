"""Classify documents by co-training two views that teach each other.

One classifier sees only the text (words and character runs), the other only
metadata. In each round, every classifier labels the unlabelled documents it is
most sure of for the *other* one, so that each learns from evidence it cannot
see itself. Both are then calibrated on held-out true labels, and their odds
are multiplied to score all documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pkgfleet.llm.features import char_ngrams, distinct, featurized, first_by_hash, rows_of, summed, word_ngrams
from pkgfleet.llm.linear import Model, Rows, fit_fully, stacked, train
from pkgfleet.llm.storage import with_fields
from pkgfleet.llm.words import LOWER, blocks

BITS = 17
#: A pseudo-label needs this probability, and each round hands over at most this share of the pool for each class.
SURE, SHARE = 0.95, 0.1
_LETTERS = LOWER.copy()
_LETTERS[[b for b in range(0x80) if not chr(b).isalnum()]] = 0x20


def _text_view(data: np.ndarray, bounds: np.ndarray) -> list[Rows]:
    """Bare lower-case words, which carry the topic, and runs of four characters, which carry the form."""
    return [distinct(word_ngrams(_LETTERS[data], bounds, 1, BITS, 0)), distinct(char_ngrams(data, bounds, 4, BITS, 1))]


def _meta_view(data: np.ndarray, bounds: np.ndarray) -> list[Rows]:
    return [word_ngrams(data, bounds, 1, BITS, 0), word_ngrams(data, bounds, 2, BITS, 1)]


def _meta_text(docs: DataFrame, columns: Sequence[str]) -> Column:
    """The metadata as words like ``lang=en``; numbers by order of magnitude."""
    types = dict(docs.dtypes)
    words = []
    for name in columns:
        value = F.col(name)
        if types[name] not in ("string", "boolean", "date"):
            value = F.floor(F.log2(F.abs(value) + 1) * 2)
        words.append(F.concat(F.lit(f"{name}="), F.coalesce(F.regexp_replace(value.cast("string"), r"\s", "_"), F.lit("?"))))
    return F.concat_ws(" ", *words)


def _sure(model: Model, rows: Rows) -> tuple[np.ndarray, np.ndarray]:
    """The pool's surest rows of both classes and their labels."""
    good = model.probability(rows.dot(model.weights))
    most = max(1, int(SHARE * len(good)))
    order = np.argsort(good, kind="stable")
    low, high = order[:most], order[-most:]
    low, high = low[good[low] <= 1 - SURE], high[good[high] >= SURE]
    return np.concatenate([low, high]), np.concatenate([np.zeros(len(low), bool), np.ones(len(high), bool)])


def _teach(views: list[Rows], labels: np.ndarray, pools: list[Rows], rounds: int) -> list[Model]:
    width = 2 << BITS
    models = [train(view, labels, width, fit_fully) for view in views]
    for _ in range(rounds if len(pools[0].bounds) > 1 else 0):
        lessons = [_sure(model, pool) for model, pool in zip(models, pools)]
        models = [
            train(view, labels, width, fit_fully, extra=(pool.take(rows), taught))
            for view, pool, (rows, taught) in zip(views, pools, reversed(lessons))
        ]
    return models


def co_train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "good",
    metadata: Sequence[str] = ("lang", "source", "n_chars"),
    rounds: int = 3,
    most_labels: int = 3000,
    most_pool: int = 3000,
    threshold: float = 0.4,
) -> DataFrame:
    """``docs`` plus ``text_score``, ``meta_score``, ``score`` (probabilities) and ``kept``.

    The classifiers learn from at most ``most_labels`` labelled and ``most_pool``
    other documents, picked by hash of the id; all documents are scored. Null
    labels are ignored and of several labels the lowest counts; without labels
    every score is one half. Missing metadata is a value of its own, and a null or
    empty text is judged by what little a text without words says. Columns named
    like the added ones are replaced.
    """
    added = ("text_score", "meta_score", "score", "kept")
    docs = docs.drop(*added)
    spark = docs.sparkSession
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    known = known.groupBy(id_col).agg(F.min(F.col(label_col).cast("int")).alias("_good"))
    known = first_by_hash(known, id_col, most_labels)
    pool = first_by_hash(docs.select(id_col).where(F.col(id_col).isNotNull()), id_col, most_pool, seed=1).distinct()
    picked = known.unionByName(pool.join(known, id_col, "left_anti").withColumn("_good", F.lit(None).cast("int")))
    meta = _meta_text(docs, metadata)
    # At most ``most_labels + most_pool`` rows.
    sample = docs.select(id_col, meta.alias("_meta"), text_col).join(F.broadcast(picked), id_col)
    table = featurized(sample.select(id_col, "_good", "_meta", text_col), _text_view).sort_by([(id_col, "ascending"), ("_meta", "ascending")])

    given = np.asarray(table.column("_good").is_valid())
    truth = np.asarray(table.column("_good").fill_null(0)) > 0
    text = rows_of(table)
    parts = [summed(_meta_view(data, bounds)) for _, _, data, bounds in blocks(table.column("_meta").combine_chunks())]
    views = [text, stacked(parts)]
    known_rows, pool_rows = np.flatnonzero(given), np.flatnonzero(~given)
    models = _teach([v.take(known_rows) for v in views], truth[given], [v.take(pool_rows) for v in views], rounds)
    share = (truth[given].sum() + 1) / (given.sum() + 2)
    shared = spark.sparkContext.broadcast((*models, float(np.log(share / (1 - share)))))
    place = docs.columns.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_text, by_meta, usual = shared.value
        for batch in batches:
            metas = batch.column(batch.num_columns - 1)
            for first, end, data, bounds in blocks(batch.column(place)):
                odds = [by_text.slope * sum(r.dot(by_text.weights) for r in _text_view(data, bounds)) + by_text.offset]
                (meta,) = blocks(metas.slice(first, end - first))
                odds.append(by_meta.slope * sum(r.dot(by_meta.weights) for r in _meta_view(*meta[2:])) + by_meta.offset)
                # Each view's odds hold the usual odds once; together they count once, too.
                scores = [1 / (1 + np.exp(-np.clip(x, -30, 30))) for x in (*odds, odds[0] + odds[1] - usual)]
                columns = [*(pa.array(x, pa.float64()) for x in scores), pa.array(scores[-1] >= threshold)]
                part = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *columns], names=[*part.schema.names[:-1], *added])

    schema = with_fields(docs, text_score="double", meta_score="double", score="double", kept="boolean")
    return docs.withColumn("_meta", meta).mapInArrow(score, schema)

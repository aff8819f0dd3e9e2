"""Quality rules for documents: fixed limits on counts, then a trained classifier.

The classifier is a logistic regression on hashed word and character n-grams,
fitted to labelled documents and calibrated on held-out ones, so its score is
a probability that one fixed threshold fits. Texts are counted and scored in
Arrow batches; no document leaves its partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pkgfleet.llm.features import char_ngrams, featurized, first_by_hash, rows_of, word_ngrams
from pkgfleet.llm.linear import Model, Rows, train
from pkgfleet.llm.storage import with_fields
from pkgfleet.llm.words import IS_SPACE, Slices, blocks, byte_values, find_words, mix, row_sums, window_starts, word_hashes

#: Fewer words, or a larger share of words in repeated 5-word windows (percent), fail a document.
LEAST_WORDS, MOST_REPEATED, WINDOW = 10, 20, 5
#: The lowest probability of good quality that keeps a document.
THRESHOLD = 0.35
BITS = 17
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _ngrams(data: np.ndarray, bounds: np.ndarray) -> list[Rows]:
    return [word_ngrams(data, bounds, 1, BITS, 0), word_ngrams(data, bounds, 2, BITS, 1), char_ngrams(data, bounds, 4, BITS, 2)]


def _recurring(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each item occurs twice or more in its row, and whether it is a later copy."""
    keys = hashes ^ mix(rows.astype(np.uint64) + np.uint64(1))
    _, first, place, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    later = np.ones(len(keys), dtype=bool)
    later[first] = False
    return counts[place] > 1, later


def _counts(data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """The columns of ``COUNTS`` for a block of texts."""
    n_rows = len(bounds) - 1
    starts, ends, rows = find_words(data, bounds)
    n_words = np.bincount(rows, minlength=n_rows)
    letters = row_sums(~IS_SPACE[data] & ((data & 0xC0) != 0x80), bounds)

    breaks = np.unique(np.concatenate([bounds[:-1], np.flatnonzero(data == 0x0A) + 1]))
    breaks = breaks[breaks < len(data)]
    line_ends = np.append(breaks[1:], len(data)) if len(breaks) else breaks
    has_word = np.searchsorted(starts, breaks) < np.searchsorted(starts, line_ends)
    begin, end = breaks[has_word], line_ends[has_word]
    end = end - (data[end - 1] == 0x0A)
    line_rows = np.searchsorted(bounds, begin, side="right") - 1
    _, repeated = _recurring(Slices(byte_values(0)[data]).hash(begin, end), line_rows)

    at = window_starts(rows, WINDOW)
    twice, _ = _recurring(Slices(word_hashes(data, starts, ends)).hash(at, at + WINDOW), rows[at])
    covered = np.zeros(len(rows) + 1, dtype=np.int64)
    np.add.at(covered, at[twice], 1)
    np.add.at(covered, at[twice] + WINDOW, -1)
    in_repeats = np.cumsum(covered[:-1]) > 0
    return [
        n_words,
        letters,
        row_sums(_IS_SYMBOL[data], bounds),
        np.bincount(line_rows[repeated], minlength=n_rows),
        np.bincount(rows[in_repeats], minlength=n_rows),
    ]


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, most_labels: int) -> Model:
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    known = known.groupBy(id_col).agg(F.min(F.col(label_col).cast("int")).alias("_good"))
    sample = first_by_hash(known, id_col, most_labels)
    texts = docs.select(id_col, text_col).join(F.broadcast(sample), id_col)  # at most ``most_labels`` rows
    table = featurized(texts.select(id_col, "_good", text_col), _ngrams).sort_by(id_col)
    return train(rows_of(table), np.asarray(table.column("_good")) > 0, 3 << BITS)


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    threshold: float = THRESHOLD,
    most_labels: int = 2000,
) -> DataFrame:
    """``docs`` plus the counts, ``base_failed``, ``quality_score`` and ``kept``.

    The counts are ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines equal to an earlier one) and ``n_repeat_words`` (words in
    repeated 5-word windows). ``labels`` (1 good, 0 bad) trains the classifier on at
    most ``most_labels`` documents; null labels are ignored, of several labels the
    lowest counts, and without any every document scores one half. A null or empty
    text has no words and fails. Columns named like the added ones are replaced.
    """
    added = (*COUNTS, "base_failed", "quality_score", "kept")
    docs = docs.drop(*added)
    model = docs.sparkSession.sparkContext.broadcast(fit_quality(docs, labels, id_col, text_col, label_col, most_labels))
    place = docs.columns.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, bounds in blocks(batch.column(place)):
                counts = _counts(data, bounds)
                n_words, repeated = counts[0], counts[-1]
                failed = (n_words < LEAST_WORDS) | (100 * repeated > MOST_REPEATED * n_words)
                good = model.value.probability(sum(rows.dot(model.value.weights) for rows in _ngrams(data, bounds)))
                columns = [*(pa.array(x, pa.int64()) for x in counts), pa.array(failed), pa.array(good, pa.float64())]
                columns.append(pa.array(~failed & (good >= threshold)))
                part = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], names=[*part.schema.names, *added])

    counts = dict.fromkeys(COUNTS, "long")
    return docs.mapInArrow(score, with_fields(docs, **counts, base_failed="boolean", quality_score="double", kept="boolean"))

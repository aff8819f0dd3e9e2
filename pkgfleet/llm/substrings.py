"""Remove long passages that repeat across documents.

A passage repeats when a window of ``size`` consecutive words also occurs in a
document with a smaller id. Only few windows do, so a count-min sketch sorts
out the rest first:

1. Each window is represented by its anchor, the smallest hash among the short
   word runs inside it. Equal windows have equal anchors, and neighbouring
   windows mostly share one, so a text has far fewer anchors than windows.
2. Every task counts, in a sketch, the rows that hold each anchor. The merged
   sketch overestimates, so a window whose anchor is estimated to occur once
   cannot repeat.
3. The other windows are grouped exactly (by 96 bits of two independent hashes),
   and every window whose smallest document id is below its own is removed.
   Windows estimated in many documents are dealt over salts first, and only the
   smallest id of each salt meets the others, so a window that a third of all
   documents share never meets in one task.

The sketch grows with the text up to ``most_cells``. Beyond that more windows
reach the exact grouping; the result is the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pkgfleet.llm.sketch import cells_for, count_keys, estimate, text_bytes
from pkgfleet.llm.storage import rank_id, stored, with_fields
from pkgfleet.llm.words import Slices, blocks, find_words, window_starts, word_hashes

#: Words in the runs that anchors are chosen from.
RUN = 8
#: Windows with a higher estimate are grouped in two steps, by salt first; a sketch cell holds up to 255.
FREQUENT, SALTS = 200, 1024


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of each ``size`` consecutive values."""
    reach = 1
    while 2 * reach <= size:
        values = np.minimum(values[: len(values) - reach], values[reach:])
        reach *= 2
    rest = size - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _anchors(hashes: np.ndarray, size: int) -> np.ndarray:
    """The anchor of the window beginning at each word, for as many as fit."""
    run = min(RUN, size)
    at = np.arange(len(hashes) - run + 1)
    return _sliding_min(Slices(hashes).hash(at, at + run), size - run + 1)


def _anchor_keys(size: int):
    def keys(column: pa.Array) -> Iterator[np.ndarray]:
        for _, _, data, bounds in blocks(column):
            starts, ends, rows = find_words(data, bounds)
            windows = window_starts(rows, size)
            if len(windows):
                anchors = _anchors(word_hashes(data, starts, ends), size)[windows]
                # Once for each row: neighbouring windows share their anchor.
                order = np.lexsort((anchors, rows[windows]))
                anchors, owner = anchors[order], rows[windows][order]
                first = np.ones(len(anchors), dtype=bool)
                first[1:] = (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1])
                yield anchors[first]

    return keys


def repeated_windows(docs: DataFrame, id_col: str, text_col: str, size: int, most_cells: int = 1 << 27) -> DataFrame:
    """``(_id, _text, at)``: windows that also occur in a document with a smaller id.

    ``_id`` ranks a missing id last, ``_text`` is the text's ``hash`` (it tells
    rows apart that share an id) and ``at`` is the window's first word.
    """
    width = cells_for(text_bytes(docs, text_col), 64, most_cells)
    table = count_keys(docs, text_col, _anchor_keys(size), width, 4, "uint8")
    sketch = docs.sparkSession.sparkContext.broadcast(table)

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, marks = (np.asarray(batch.column(i)) for i in (0, 1))
            for first, _, data, bounds in blocks(batch.column(2)):
                starts, ends, rows = find_words(data, bounds)
                windows = window_starts(rows, size)
                if not len(windows):
                    continue
                hashes = word_hashes(data, starts, ends)
                counts = estimate(sketch.value, _anchors(hashes, size)[windows])
                windows, counts = windows[counts > 1], counts[counts > 1]
                if not len(windows):
                    continue
                row = rows[windows]
                first_word = np.searchsorted(rows, row)
                other = word_hashes(data, starts, ends, seed=1)
                yield pa.record_batch(
                    {
                        "_id": ids[first + row],
                        "_text": marks[first + row],
                        "at": (windows - first_word).astype(np.int32),
                        "a": Slices(hashes).hash(windows, windows + size).view(np.int64),
                        "b": (Slices(other).hash(windows, windows + size) >> np.uint64(32)).astype(np.uint32).view(np.int32),
                        "frequent": counts > FREQUENT,
                    }
                )

    rows = docs.select(rank_id(id_col).alias("_id"), F.hash(text_col).alias("_text"), text_col)
    # Only windows that many documents share are dealt by salt, too.
    salt = F.when(F.col("frequent"), F.pmod(F.xxhash64("_id", "at"), F.lit(SALTS))).otherwise(0).cast("int")
    windows = rows.mapInArrow(likely, "_id long, _text int, at int, a long, b int, frequent boolean").withColumn("salt", salt)
    judged = windows.withColumn("owner", F.min("_id").over(Window.partitionBy("a", "b", "salt")))
    judged = stored(judged.where("_id > owner or frequent").drop("salt"), "shared-windows")
    # The smallest of each salt still have to be compared with each other.
    firsts = judged.where("_id = owner").withColumn("owner", F.min("_id").over(Window.partitionBy("a", "b")))
    return judged.unionByName(firsts).where("_id > owner").select("_id", "_text", "at")


def drop_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 50, most_cells: int = 1 << 27
) -> DataFrame:
    """``docs`` plus ``kept_text`` (string), ``n_words`` and ``n_removed`` (long).

    ``kept_text`` holds the words that no repeated window covers, joined by one
    space. Windows are judged on the input, not on what is left of it.
    A null or empty text has no words; rows without an id rank after all others;
    repeated rows of one id never remove each other's words. Columns named like
    the added ones are replaced.
    """
    added = ("kept_text", "n_words", "n_removed")
    docs = docs.drop(*added)
    hits = (
        repeated_windows(docs, id_col, text_col, size, most_cells)
        .groupBy("_id", "_text")
        .agg(F.collect_list("at").alias("_hits"))
    )
    marked = docs.withColumns({"_id": rank_id(id_col), "_text": F.hash(text_col)}).join(hits, ["_id", "_text"], "left")
    marked = marked.drop("_id", "_text")
    place = marked.columns.index(text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, totals, removed = [], [], []
            for text, hits in zip(batch.column(place).cast(pa.large_binary()), batch.column(batch.num_columns - 1)):
                words = (text.as_py() or b"").split()
                covered = np.zeros(len(words) + 1, dtype=np.int64)
                if hits.is_valid:
                    at = np.asarray(hits.values)
                    np.add.at(covered, at, 1)
                    np.add.at(covered, at + size, -1)
                gone = np.cumsum(covered[:-1]) > 0
                kept.append(b" ".join(w for w, x in zip(words, gone.tolist()) if not x) if gone.any() else b" ".join(words))
                totals.append(len(words))
                removed.append(int(gone.sum()))
            columns = [*batch.columns[:-1], pa.array(kept, pa.binary()).cast(pa.string()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], *added])

    return marked.mapInArrow(cut, with_fields(docs, kept_text="string", n_words="long", n_removed="long"))

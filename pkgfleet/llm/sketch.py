"""Count-min sketches of a corpus: one table per task, added up by Spark.

Every task counts its keys in a fixed table; the tables travel in slices and
are summed pairwise, so no task ever holds more than two copies of a slice.
A cell counts all keys that fall into it: an estimate is never too low
(up to ``limit``, where counts stop).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pkgfleet.llm.words import mix

_SLICE = 1 << 18


def cells_for(n_bytes: int, bytes_per_cell: int, most: int) -> int:
    """Cells of a sketch row: a power of two in proportion to the text, at most ``most``."""
    wanted = max(1 << 18, n_bytes // bytes_per_cell)
    return min(most, 1 << (wanted - 1).bit_length())


def text_bytes(docs: DataFrame, text_col: str) -> int:
    return docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0


def _cells(keys: np.ndarray, row: int, width: int) -> np.ndarray:
    return (mix(keys + np.uint64(row * 0x632BE59BD9B4E019 % 2**64)) & np.uint64(width - 1)).astype(np.int64)


def _added(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    total = a + b
    total[total < a] = np.iinfo(a.dtype).max
    return total


def count_keys(
    docs: DataFrame, text_col: str, keys: Callable[[pa.Array], Iterator[np.ndarray]], width: int, depth: int, dtype: str
) -> np.ndarray:
    """Counts of all keys that ``keys`` yields for the text column, as ``(depth, width)``."""
    most = np.iinfo(dtype).max

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((depth, width), dtype=dtype)
        for batch in batches:
            for found in keys(batch.column(0)):
                for row in range(depth):
                    cells, counts = np.unique(_cells(found, row, width), return_counts=True)
                    table[row, cells] = np.minimum(table[row, cells] + counts, most)
        flat = table.reshape(-1)
        for at in range(0, len(flat), _SLICE):
            part = flat[at : at + _SLICE]
            if part.any():
                yield pa.record_batch({"at": pa.array([at], pa.int64()), "counts": pa.array([part.tobytes()], pa.binary())})

    # Few, larger tasks: each sends a whole table, however little text it has read.
    tasks = max(1, docs.sparkSession.sparkContext.defaultParallelism)
    tables = docs.select(text_col).coalesce(tasks).mapInArrow(tally, "at long, counts binary")
    merged = (
        tables.rdd.map(lambda row: (row["at"], np.frombuffer(row["counts"], dtype=dtype)))
        .reduceByKey(_added)
        .map(lambda x: (x[0], x[1].tobytes()))
    )
    total = np.zeros(depth * width, dtype=dtype)
    for at, part in merged.collect():  # the sketch itself: depth * width cells
        part = np.frombuffer(part, dtype=dtype)
        total[at : at + len(part)] = part
    return total.reshape(depth, width)


def estimate(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """At least the number of times each key was counted."""
    depth, width = table.shape
    found = table[0, _cells(keys, 0, width)]
    for row in range(1, depth):
        found = np.minimum(found, table[row, _cells(keys, row, width)])
    return found

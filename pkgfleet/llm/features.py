"""Hashed n-gram features of whole texts, and bounded training samples of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pkgfleet.llm.linear import Rows
from pkgfleet.llm.storage import with_fields
from pkgfleet.llm.words import Slices, blocks, byte_values, find_words, window_starts, word_hashes

#: What turns a block of texts into feature rows, one ``Rows`` for each kind of feature.
Featurizer = Callable[[np.ndarray, np.ndarray], list[Rows]]

_SCALE = 30.0


def _shares(hashes: np.ndarray, owners: np.ndarray, n_rows: int, bits: int, kind: int) -> Rows:
    """Each n-gram counts with its share of the row's n-grams of that kind."""
    bounds = np.searchsorted(owners, np.arange(n_rows + 1))
    ids = (hashes >> np.uint64(64 - bits)).astype(np.int32) + (kind << bits)
    return Rows(ids, np.repeat(_SCALE / np.maximum(np.diff(bounds), 1), np.diff(bounds)).astype(np.float32), bounds)


def word_ngrams(data: np.ndarray, bounds: np.ndarray, size: int, bits: int, kind: int) -> Rows:
    starts, ends, rows = find_words(data, bounds)
    at = window_starts(rows, size)
    return _shares(Slices(word_hashes(data, starts, ends)).hash(at, at + size), rows[at], len(bounds) - 1, bits, kind)


def char_ngrams(data: np.ndarray, bounds: np.ndarray, size: int, bits: int, kind: int) -> Rows:
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    at = window_starts(rows, size)
    return _shares(Slices(byte_values(0)[data]).hash(at, at + size), rows[at], len(bounds) - 1, bits, kind)


def distinct(rows: Rows) -> Rows:
    """Each feature once for each row however often it occurs, rows scaled to unit length.

    A few telling words then weigh as much as any others, also in a long text.
    """
    n_rows = len(rows.bounds) - 1
    keys = np.sort(np.repeat(np.arange(n_rows), np.diff(rows.bounds)) << 32 | rows.ids)
    keys = keys[np.diff(keys, prepend=-1) > 0]
    bounds = np.searchsorted(keys, np.arange(n_rows + 1) << 32)
    sizes = np.diff(bounds)
    return Rows((keys & 0xFFFFFFFF).astype(np.int32), np.repeat(1 / np.sqrt(np.maximum(sizes, 1)), sizes).astype(np.float32), bounds)


def summed(parts: list[Rows]) -> Rows:
    """All kinds of features in one, each feature once for each row."""
    owners = np.concatenate([np.repeat(np.arange(len(p.bounds) - 1), np.diff(p.bounds)) for p in parts])
    keys = owners.astype(np.int64) << 32 | np.concatenate([p.ids for p in parts])
    keys, place = np.unique(keys, return_inverse=True)
    values = np.bincount(place, weights=np.concatenate([p.values for p in parts]), minlength=len(keys))
    bounds = np.searchsorted(keys >> 32, np.arange(len(parts[0].bounds)))
    return Rows((keys & 0xFFFFFFFF).astype(np.int32), values.astype(np.float32), bounds)


def featurized(texts: DataFrame, featurize: Featurizer) -> pa.Table:
    """The texts' features, for a bounded sample: ``texts`` columns but the last, then ``ids`` and ``values``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, bounds in blocks(batch.column(batch.num_columns - 1)):
                rows = summed(featurize(data, bounds))
                offsets = pa.array(rows.bounds.astype(np.int32))
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (rows.ids, rows.values)]
                others = batch.slice(first, end - first).columns[:-1]
                yield pa.RecordBatch.from_arrays([*others, *lists], names=[*batch.schema.names[:-1], "ids", "values"])

    schema = with_fields(texts.drop(texts.columns[-1]), ids="array<int>", values="array<float>")
    return texts.mapInArrow(run, schema).toArrow()


def rows_of(table: pa.Table) -> Rows:
    ids, values = (table.column(name).combine_chunks() for name in ("ids", "values"))
    sizes = np.asarray(ids.value_lengths(), dtype=np.int64) if len(ids) else np.zeros(0, np.int64)
    return Rows(np.asarray(ids.flatten()), np.asarray(values.flatten()), np.concatenate([[0], np.cumsum(sizes)]))


def first_by_hash(rows: DataFrame, id_col: str, most: int, seed: int = 0) -> DataFrame:
    """At most ``most`` rows, the same ones in every run."""
    order: Column = F.xxhash64(F.col(id_col), F.lit(seed))
    return rows.orderBy(order, id_col).limit(most)

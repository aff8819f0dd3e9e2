"""Shards along a Hilbert curve over several metadata columns.

Each column is cut into as many bins of similar size as the curve has steps in
that direction. Documents sorted by their place on the curve are close in every
column at once, so equal runs of them make files with narrow ranges in each,
and a filter on any of the columns skips most files.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pkgfleet.llm.storage import stored

#: Bits of each column's bin.
BITS = 5


def hilbert_index(bins: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve for each column of ``bins``, one row per dimension (Skilling's transform)."""
    x = [b.astype(np.int64) for b in bins]
    top = 1 << (bits - 1)
    step = top
    while step > 1:
        low = step - 1
        for i in range(len(x)):
            high = (x[i] & step) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(high, x[0] ^ low, x[0] ^ swap)
            x[i] = x[i] ^ swap if i else x[i]
        step >>= 1
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    turn = np.zeros_like(x[0])
    step = top
    while step > 1:
        turn = np.where((x[-1] & step) > 0, turn ^ (step - 1), turn)
        step >>= 1
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for value in x:
            place = place << 1 | (value ^ turn) >> bit & 1
    return place


def _ordered(name: str, kind: str) -> Column:
    """A value in the order of the column, null first: bytes for strings, else a number."""
    if kind != "string":
        return F.coalesce(F.col(name).cast("double"), F.lit(float("-inf")))
    return F.coalesce(F.concat(F.lit("_"), F.col(name)), F.lit("")).cast("binary")


def _edges(docs: DataFrame, value: Column, bins: int) -> list[bytes]:
    """The values at which the rows, in order of ``value``, pass from one of ``bins`` equal parts to the next."""
    counts = docs.groupBy(value.alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
    counts = stored(counts.repartitionByRange("_value").withColumn("_part", F.spark_partition_id()), "hilbert-values")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each range partition.
    starts = counts.groupBy("_part").agg(F.sum("_rows").alias("_sum"))
    starts = starts.select(
        "_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"), F.sum("_sum").over(Window.partitionBy()).alias("_all")
    )
    upto = F.col("_before") + F.sum("_rows").over(Window.partitionBy("_part").orderBy("_value"))
    passed = counts.join(F.broadcast(starts), "_part").withColumn("_upto", upto)
    passed = passed.where(F.expr(f"_upto * {bins} div _all > (_upto - _rows) * {bins} div _all"))
    return [bytes(r["_value"]) for r in passed.select("_value").collect()]  # at most ``bins`` rows


def _bin(value: Column, edges: Sequence[float] | Sequence[bytes]) -> Column:
    return reduce(lambda a, edge: a + (value > edge).cast("int"), sorted(set(edges)), F.lit(0))


def hilbert_shards(
    docs: DataFrame, shards: int, columns: Sequence[str] = ("lang", "source", "n_chars"), id_col: str = "doc_id", bits: int = BITS
) -> DataFrame:
    """``docs`` plus ``curve`` (long), ``shard`` (int) and ``slot`` (long, from 0 in each shard).

    Shards are runs along the curve whose row counts differ by at most one. Ties on
    the curve are cut by id, so a value that most rows share is spread over shards.
    Nulls come first in their column, repeated rows are placed side by side, and
    with fewer rows than shards some shards are empty. Columns named like the added
    ones are replaced.
    """
    docs = docs.drop("curve", "shard", "slot")
    types = dict(docs.dtypes)
    values = {f"_{i}": _ordered(name, types[name]) for i, name in enumerate(columns)}
    numbers = [k for k, name in zip(values, columns) if types[name] != "string"]
    parts = [k / (1 << bits) for k in range(1, 1 << bits)]
    found = dict(zip(numbers, docs.select([values[k].alias(k) for k in numbers]).approxQuantile(numbers, parts, 0.5 / (1 << bits))))
    found |= {k: _edges(docs, value, 1 << bits) for k, value in values.items() if k not in numbers}

    @F.pandas_udf("long")
    def place(bins: pd.DataFrame) -> pd.Series:
        return pd.Series(hilbert_index(bins.to_numpy().T, bits))

    bins = F.struct(*(_bin(value, found[k]).alias(k) for k, value in values.items()))
    ordered = stored(
        docs.withColumn("curve", place(bins))
        .repartitionByRange("curve", F.xxhash64(id_col))
        .sortWithinPartitions("curve", F.xxhash64(id_col))
        .withColumn("_at", F.monotonically_increasing_id()),
        "hilbert-order",
    )
    # The id's upper part numbers the range partitions, its lower part their rows.
    part, row = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"), F.sum("_rows").over(Window.partitionBy()).alias("_all")
    )
    # One row for each range partition.
    ranked = ordered.withColumn("_part", part).join(F.broadcast(starts), "_part").withColumn("_rank", F.col("_before") + row)
    return (
        ranked.withColumn("shard", F.expr(f"cast(_rank * {shards} div _all as int)"))
        .withColumn("slot", F.expr(f"_rank - (shard * _all + {shards} - 1) div {shards}"))
        .select(*docs.columns, "curve", "shard", "slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """One folder of Parquet for each shard, rows in the order of their slots."""
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)

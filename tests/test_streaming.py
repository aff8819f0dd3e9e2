"""Streaming jobs: resume after a stop with no lost and no repeated request, and agree with batch results."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from pkgfleet.operators import replay
from pkgfleet.schema import ALL_TABLES
from pkgfleet.sources.catalog import load_catalog
from pkgfleet.streaming.hourly import closed_windows, hourly_counts_result, open_windows, run_hourly_counts


def _split_feed(source: str, parts: int):
    """A copy of the catalog whose change feed is a folder of ``parts`` files in stored order."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for table in ALL_TABLES:
        if table != "change_request":
            pq.write_table(pq.read_table(os.path.join(source, f"{table}.parquet")), os.path.join(folder, f"{table}.parquet"))
    feed = pq.read_table(os.path.join(source, "change_request.parquet"))
    os.makedirs(os.path.join(folder, "change_request.parquet"))
    size = -(-feed.num_rows // parts)
    chunks = [feed.slice(i * size, size) for i in range(parts)]
    return folder, chunks


def _add_chunk(folder, chunks, i):
    pq.write_table(chunks[i], os.path.join(folder, "change_request.parquet", f"part-{i:04d}.parquet"))


def test_hourly_counts_resume_and_match_batch(spark):
    folder, chunks = _split_feed(data_dir("sf0.01"), 3)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _add_chunk(folder, chunks, 0)
    run_hourly_counts(spark, folder, out, max_files_per_trigger=1)
    early = {tuple(r) for r in closed_windows(spark, out).collect()}
    _add_chunk(folder, chunks, 1)
    _add_chunk(folder, chunks, 2)
    run_hourly_counts(spark, folder, out, max_files_per_trigger=1)
    rows = hourly_counts_result(spark, out).collect()
    got = {(r["window_start"], r["op"]): r["n"] for r in rows}
    assert len(got) == len(rows), "a window was written twice"
    assert early and early < {tuple(r) for r in closed_windows(spark, out).collect()}
    # The newest request keeps every window of the last 73 hours open.
    assert {r["window_start"] for r in open_windows(spark, out).collect()} == {w for w, _ in got if w > max(got)[0] - dt.timedelta(hours=74)}
    feed = load_catalog(spark, folder).change_request
    op = F.upper(F.trim("op"))
    want = (
        feed.where(F.col("ts").isNotNull())
        .dropDuplicates(["seq"])
        .groupBy(F.date_trunc("hour", "ts").alias("w"), F.when(op.isin("INSTALL", "REMOVE"), op).otherwise("OTHER").alias("op"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    assert got == {(r["w"], r["op"]): r["n"] for r in want.collect()}

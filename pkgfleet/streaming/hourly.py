"""Streaming hourly request counts that accept requests up to three days late.

Copies of a request (same ``seq``) are dropped within the watermark, and rows
older than the watermark are dropped by the aggregation, so a copy can never
be counted twice. The 73-hour watermark keeps every window open while
requests up to 73 hours older than the newest one seen may still arrive.
A window's counts are written once, when the watermark has passed it; until then
they are part of the stream's state, where they can be read at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pkgfleet.functions.text import normalized_op
from pkgfleet.schema import SCHEMAS
from pkgfleet.sources.catalog import feed_glob
from pkgfleet.sources.locations import join_path
from pkgfleet.sources.versions import exists

# Just past 73 hours, since a request at the watermark itself is dropped.
LATENESS = "262801 seconds"
_CLOSED, _CHECKPOINT = "closed", "_checkpoint"


def hourly_counts_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of ``(window, op, n)`` over the change feed at ``source``."""
    reader = spark.readStream.schema(SCHEMAS["change_request"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.option("basePath", source).parquet(feed_glob(source))
    op = normalized_op("op")
    return (
        raw.where(F.col("ts").isNotNull())
        .withWatermark("ts", LATENESS)
        .dropDuplicatesWithinWatermark(["seq"])
        .withColumn("op", F.when(op.isin("INSTALL", "REMOVE"), op).otherwise(F.lit("OTHER")))
        .groupBy(F.window("ts", "1 hour"), "op")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def run_hourly_counts(
    spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None
) -> None:
    """Run the count stream over everything available; counts of closed windows go below ``out``."""
    query = (
        hourly_counts_stream(spark, source, max_files_per_trigger)
        .select(F.col("window.start").alias("window_start"), "op", "n")
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", join_path(out, _CLOSED))
        .option("checkpointLocation", join_path(out, _CHECKPOINT))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def closed_windows(spark: SparkSession, out: str) -> DataFrame:
    """Final counts ``(window_start, op, n)`` of the windows that no accepted request can fall into any more."""
    columns = "window_start timestamp, op string, n bigint"
    if not exists(spark, join_path(out, _CLOSED)):
        return spark.createDataFrame([], columns)
    return spark.read.schema(columns).parquet(join_path(out, _CLOSED))


def open_windows(spark: SparkSession, out: str) -> DataFrame:
    """Counts so far ``(window_start, op, n)`` of the windows still open, from the stream's own state."""
    checkpoint = join_path(out, _CHECKPOINT)
    if not exists(spark, join_path(checkpoint, "state")):
        return spark.createDataFrame([], "window_start timestamp, op string, n bigint")
    operators = spark.read.format("state-metadata").load(checkpoint)
    counts = operators.where("operatorName = 'stateStoreSave'").first()["operatorId"]
    state = spark.read.format("statestore").option("operatorId", counts).load(checkpoint)
    return state.select(F.col("key.window.start").alias("window_start"), F.col("key.op").alias("op"), F.col("value.count").alias("n"))


def hourly_counts_result(spark: SparkSession, out: str) -> DataFrame:
    """Count per (window_start, op): closed windows, and open ones as counted so far."""
    return closed_windows(spark, out).unionByName(open_windows(spark, out))

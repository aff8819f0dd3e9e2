"""Cleaning the change feeds: redelivered copies, bad requests, late arrivals, reported conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pkgfleet.functions.sequencing import prior_max
from pkgfleet.operators.replay import INSTALL, REMOVE, distinct_requests
from pkgfleet.sources.catalog import Catalog


def dedupe_change_requests(cat: Catalog) -> DataFrame:
    """One row per request with copies counted, op normalized and validity flagged."""
    req = distinct_requests(cat.table("change_request"))
    valid = F.col("op").isin(INSTALL, REMOVE) & F.col("env_id").isNotNull() & F.col("version_id").isNotNull()
    return req.select("seq", "ts", "env_id", "version_id", "op", "txn_id", "copies", valid.alias("valid"))


def quarantine_change_requests(cat: Catalog) -> DataFrame:
    """Every problem of every request that can never apply: one row per (seq, problem)."""
    return request_problems(cat).select("seq", F.explode("problems").alias("problem"))


def request_problems(cat: Catalog) -> DataFrame:
    """Distinct requests with ``problems``: the array of every problem each has (empty when fine)."""
    req = distinct_requests(cat.table("change_request"))
    envs = cat.environment.select("env_id").distinct().withColumn("_env_ok", F.lit(True))
    vers = cat.package_version.select("version_id").distinct().withColumn("_ver_ok", F.lit(True))
    checks = [
        F.when(~F.col("op").isin(INSTALL, REMOVE), F.lit("BAD_OP")),
        F.when(F.col("env_id").isNull(), F.lit("NULL_ENV")),
        F.when(F.col("version_id").isNull(), F.lit("NULL_VERSION")),
        F.when(F.col("env_id").isNotNull() & F.col("_env_ok").isNull(), F.lit("UNKNOWN_ENV")),
        F.when(F.col("version_id").isNotNull() & F.col("_ver_ok").isNull(), F.lit("UNKNOWN_VERSION")),
        F.when(F.col("ts").isNull(), F.lit("NULL_TS")),
    ]
    return (
        req.join(envs, "env_id", "left")
        .join(vers, "version_id", "left")
        .withColumn("problems", F.filter(F.array(*checks), lambda x: x.isNotNull()))
        .drop("_env_ok", "_ver_ok")
    )


def late_change_requests(cat: Catalog) -> DataFrame:
    """Requests whose timestamp is earlier than that of some request with a smaller ``seq``."""
    req = distinct_requests(cat.table("change_request")).where(F.col("ts").isNotNull()).select("seq", "env_id", "ts")
    with_prior = prior_max(req, "seq", "ts", "prior_max_ts")
    lag = F.floor((F.unix_micros("prior_max_ts") - F.unix_micros("ts")) / F.lit(1_000_000)).cast("long")
    return with_prior.where(F.col("ts") < F.col("prior_max_ts")).select(
        "seq", "env_id", "ts", "prior_max_ts", lag.alias("lag_seconds")
    )


def merge_conflict_reports(cat: Catalog) -> DataFrame:
    """The conflict table after adding reported conflicts that are new, as an insert that skips existing keys."""
    a, b = F.col("version_id_1"), F.col("version_id_2")
    stored = (
        cat.conflict_pair.where(a.isNotNull() & b.isNotNull() & (a != b))
        .select(F.least(a, b).alias("version_id_1"), F.greatest(a, b).alias("version_id_2"), "reason")
        .groupBy("version_id_1", "version_id_2")
        .agg(F.max("reason").alias("reason"))
        .withColumn("source", F.lit("stored"))
    )
    known = cat.package_version.select("version_id").distinct()
    ra, rb = F.col("version_id_a"), F.col("version_id_b")
    reported = (
        cat.table("conflict_report").where(ra.isNotNull() & rb.isNotNull() & (ra != rb))
        .join(known.withColumnRenamed("version_id", "version_id_a"), "version_id_a", "left_semi")
        .join(known.withColumnRenamed("version_id", "version_id_b"), "version_id_b", "left_semi")
        .select(
            F.least(ra, rb).alias("version_id_1"),
            F.greatest(ra, rb).alias("version_id_2"),
            F.struct("report_id", "reason").alias("_r"),
        )
        .groupBy("version_id_1", "version_id_2")
        .agg(F.min("_r").alias("_first"))
        .join(stored.select("version_id_1", "version_id_2"), ["version_id_1", "version_id_2"], "left_anti")
        .select("version_id_1", "version_id_2", F.col("_first.reason").alias("reason"), F.lit("reported").alias("source"))
    )
    return stored.unionByName(reported)

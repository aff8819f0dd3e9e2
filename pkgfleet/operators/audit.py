"""Reports over the append-only install audit log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pkgfleet.functions.counting import distinct_counts
from pkgfleet.functions.sequencing import assign_ids
from pkgfleet.sources.catalog import Catalog
from pkgfleet.sources.locations import materialize

_MICROS_PER_DAY = 86_400_000_000


def utc_day(col: str) -> F.Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(_MICROS_PER_DAY)).cast("int"))


def _as_instant(value: dt.datetime | str) -> dt.datetime:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value


def installs_as_of(cat: Catalog, as_of: dt.datetime | str = "2025-01-01 00:00:00") -> DataFrame:
    """Pairs present at ``as_of`` (UTC when naive), decided by each pair's last audit row up to then."""
    return _last_installed(cat.install_audit_log.where(F.col("action_timestamp") <= F.lit(_as_instant(as_of))))


def _last_installed(log: DataFrame) -> DataFrame:
    """Pairs whose last row of ``log`` installed them, and ``since`` when."""
    last = log.groupBy("env_id", "version_id").agg(
        F.max(F.struct("action_timestamp", "audit_id", "action")).alias("_last")
    )
    return last.where(F.col("_last.action") == "INSTALLED").select(
        "env_id", "version_id", F.col("_last.action_timestamp").alias("since")
    )


def audit_daily_activity(cat: Catalog) -> DataFrame:
    """Per UTC day and action: audit rows, distinct environments and distinct versions."""
    rows = cat.install_audit_log.where(F.col("action_timestamp").isNotNull()).withColumn("day", utc_day("action_timestamp"))
    keys = ["day", "action"]
    totals = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    return (
        totals.join(distinct_counts(rows, keys, "env_id", "environments"), keys, "left")
        .join(distinct_counts(rows, keys, "version_id", "versions"), keys, "left")
        .select(
            "day",
            "action",
            "n_rows",
            F.coalesce("environments", F.lit(0)).cast("long").alias("environments"),
            F.coalesce("versions", F.lit(0)).cast("long").alias("versions"),
        )
    )


def install_periods(cat: Catalog) -> DataFrame:
    """From when until when each environment held each version; ``removed_at`` is null while it still does.

    A pair's rows count in the order of their time, then ``audit_id``; only rows that change whether it is installed matter.
    """
    in_order = Window.partitionBy("env_id", "version_id").orderBy("action_timestamp", "audit_id")
    rows = cat.install_audit_log.where(F.col("action_timestamp").isNotNull()).withColumn("_on", F.col("action").eqNullSafe("INSTALLED"))
    changes = rows.withColumn("_was_on", F.lag("_on", 1, False).over(in_order)).where("_on != _was_on")
    return (
        changes.withColumn("removed_at", F.lead("action_timestamp").over(in_order))
        .where("_on")
        .select(F.col("audit_id").alias("installed_audit_id"), "env_id", "version_id", F.col("action_timestamp").alias("installed_at"), "removed_at")
    )


def unlogged_changes(cat: Catalog) -> DataFrame:
    """``(env_id, version_id, action)`` where the log's last word on a pair and the stored installs differ.

    Both are grouped together, so that a task holds and sorts each row once. A pair
    without an environment or version equals no other.
    """
    pair, log = ["env_id", "version_id"], cat.install_audit_log.where(F.col("action_timestamp").isNotNull())
    logged = log.select(*pair, F.struct("action_timestamp", "audit_id", "action").alias("_last"))
    rows = logged.unionByName(cat.environment_package.select(*pair, F.lit(True).alias("_stored")), allowMissingColumns=True)
    pairs = rows.groupBy(*pair).agg(F.max("_last").alias("_last"), F.max("_stored").alias("_stored"))
    stored, on = F.col("_stored").isNotNull(), F.col("_last.action").eqNullSafe("INSTALLED")
    unknown = F.col("env_id").isNull() | F.col("version_id").isNull()
    actions = F.array(F.when(stored & (unknown | ~on), F.lit("INSTALLED")), F.when(on & (unknown | ~stored), F.lit("REMOVED")))
    return pairs.select(*pair, F.explode(F.array_compact(actions)).alias("action"))


def missing_audit_entries(cat: Catalog) -> DataFrame:
    """Audit rows that bring the log in line with the stored installs.

    A stored pair that the log does not have installed gets an INSTALLED row, a
    logged one that is not stored a REMOVED row. They carry the log's latest time,
    so the log then gives the stored installs for that time and any later one.
    """
    log = cat.install_audit_log
    # Numbering reads its rows twice: to find ranges, and to deal the rows to them.
    rows = materialize(unlogged_changes(cat)).withColumn(
        "action_timestamp", F.coalesce(log.agg(F.max("action_timestamp")).scalar(), F.current_timestamp())
    )
    return assign_ids(rows, ["env_id", "version_id"], log.agg(F.max("audit_id")).scalar(), "audit_id").select(log.columns)


def outdated_installs_by_month(cat: Catalog) -> DataFrame:
    """At the start of every month of the log: installs, outdated ones, and the environments that have some.

    An install is outdated from the day on which its package's next later release came out.
    """
    later = Window.partitionBy("package_id").orderBy("release_date")
    dates = cat.package_version.where(F.col("release_date").isNotNull()).select("package_id", "release_date").distinct()
    versions = cat.package_version.select("version_id", "package_id", "release_date").join(
        dates.withColumn("next_release", F.lead("release_date").over(later)), ["package_id", "release_date"], "left"
    )
    span = cat.install_audit_log.agg(F.min("action_timestamp").alias("lo"), F.max("action_timestamp").alias("hi")).where("lo is not null")
    first_of = lambda time: F.trunc(utc_day(time), "MM")
    months = span.select(F.explode(F.sequence(first_of("lo"), first_of("hi"), F.expr("interval 1 month"))).alias("month"), "lo")
    start = F.timestamp_seconds(F.unix_date("month") * 86_400)
    months = months.where(start > F.col("lo")).select("month")  # one row a month
    held = install_periods(cat).join(versions.select("version_id", "next_release"), "version_id")
    present = held.join(F.broadcast(months), (F.col("installed_at") <= start) & (F.col("removed_at").isNull() | (F.col("removed_at") > start)))
    per_env = present.groupBy("month", "env_id").agg(
        F.count(F.lit(1)).alias("installs"), F.count(F.when(F.col("next_release") <= F.col("month"), 1)).alias("outdated")
    )
    totals = per_env.groupBy("month").agg(
        F.sum("installs").alias("installs"), F.sum("outdated").alias("outdated"), F.count(F.when(F.col("outdated") > 0, 1)).alias("environments")
    )
    return months.join(totals, "month", "left").fillna(0)

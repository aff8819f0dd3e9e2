"""Runnable jobs: each takes a session and the catalog's location and returns its result.

A job loads the catalog with its declared schemas, binds the operator's
default parameters, performs the writes the job owes (new install snapshots,
audit appends, quarantines, clean copies) into fresh folders below the
session's shared work folder, and returns the result DataFrame. Written
results are returned as read back from storage, so callers see what was
persisted.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pkgfleet.operators import audit as audit_ops
from pkgfleet.operators import admission, advance, feeds, graph, integrity, provisioning, replay, reports, upkeep
from pkgfleet.schema import FEED_TABLES, SCHEMAS, SNAPSHOT_TABLES
from pkgfleet.sources.catalog import Catalog, load_catalog, read_table, table_path, table_row_counts, write_table
from pkgfleet.sources.locations import fresh_location, join_path, materialize
from pkgfleet.sources.versions import latest_complete, new_version


def _catalog(spark: SparkSession, location: str) -> Catalog:
    return load_catalog(spark, location)


def _read(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(location, name))


def _report(operator: Callable[[Catalog], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """The job that applies ``operator`` with its default parameters to the stored catalog."""

    @wraps(operator, assigned=("__doc__", "__name__"))
    def job(spark: SparkSession, location: str) -> DataFrame:
        return operator(_catalog(spark, location))

    return job


# --- plain reports ----------------------------------------------------------


search_descriptions = _report(reports.search_descriptions)
search_names = _report(reports.search_names)
versions_released_between = _report(reports.versions_released_between)
installs_of_environment = _report(reports.installs_of_environment)
environments_by_name = _report(reports.environments_by_name)
versions_by_number = _report(reports.versions_by_number)
install_counts = _report(reports.install_counts)
oversized_environments = _report(reports.oversized_environments)
common_versions = _report(reports.common_versions)
versions_only_in = _report(reports.versions_only_in)
standalone_versions = _report(reports.standalone_versions)
most_versioned_packages = _report(reports.most_versioned_packages)
installed_packages = _report(reports.installed_packages)
versions_in_every_environment = _report(reports.versions_in_every_environment)


def environment_summary(spark: SparkSession, location: str) -> DataFrame:
    out = reports.environment_summary(_catalog(spark, location))
    out.createOrReplaceTempView("environment_summary")
    return out


active_conflicts = _report(reports.active_conflicts)
outdated_installs = _report(reports.outdated_installs)
outdated_by_user = _report(reports.outdated_by_user)
install_rollup = _report(reports.install_rollup)
max_ids = _report(reports.max_ids)
environment_health = _report(reports.environment_health)
package_install_reach = _report(reports.package_install_reach)
approx_package_reach = _report(reports.approx_package_reach)
approx_environment_size_quantiles = _report(reports.approx_environment_size_quantiles)
latest_versions = _report(reports.latest_versions)
snapshot_conflicts = _report(reports.snapshot_conflicts)
upgrade_candidates = _report(reports.upgrade_candidates)
list_environments = _report(reports.list_environments)
list_versions = _report(reports.list_versions)
installs_as_of = _report(audit_ops.installs_as_of)
audit_daily_activity = _report(audit_ops.audit_daily_activity)
install_periods = _report(audit_ops.install_periods)
outdated_installs_by_month = _report(audit_ops.outdated_installs_by_month)
atomic_group_profile = _report(replay.atomic_group_profile)
conflict_components = _report(replay.conflict_components)
conflicting_candidates = _report(replay.conflicting_candidates)


# --- graph ------------------------------------------------------------------


dependency_edges = _report(graph.dependency_edges)
package_popularity = _report(graph.package_popularity)
dependency_closure = _report(graph.dependency_closure)
all_dependency_closures = _report(graph.all_dependency_closures)
closure_depths = _report(graph.closure_depths)
reverse_dependency_closure = _report(graph.reverse_dependency_closure)
cyclic_packages = _report(graph.cyclic_packages)
package_build_order = _report(graph.package_build_order)
transitive_dependents = _report(graph.transitive_dependents)
unmet_dependencies = _report(graph.unmet_dependencies)
transitive_unmet_dependencies = _report(graph.transitive_unmet_dependencies)
graph_links = _report(graph.graph_links)


def graph_nodes(spark: SparkSession, location: str) -> DataFrame:
    """Writes nodes and links of the graph page together; returns the nodes."""
    cat = _catalog(spark, location)
    out = fresh_location(spark, "graph")
    write_table(graph.graph_nodes(cat), out, "graph_nodes")
    write_table(graph.graph_links(cat), out, "graph_links")
    return _read(spark, out, "graph_nodes")


# --- integrity and loading ----------------------------------------------------


key_violations = _report(integrity.key_violations)
column_violations = _report(integrity.column_violations)
orphan_rows = _report(integrity.orphan_rows)
canonical_conflicts = _report(integrity.canonical_conflicts)


def screen_dependencies(spark: SparkSession, location: str) -> DataFrame:
    """Writes ACCEPTED declarations (one per pair) and quarantines the rest with their verdicts."""
    cat = _catalog(spark, location)
    screened = materialize(integrity.screen_dependencies(cat))
    out = fresh_location(spark, "screened_dependencies")
    accepted = cat.version_dependency.join(
        screened.where(F.col("verdict") == "ACCEPTED").select("dependent_version_id", "required_package_id"),
        ["dependent_version_id", "required_package_id"],
        "left_semi",
    )
    write_table(accepted, out, "version_dependency")
    write_table(screened.where(F.col("verdict") != "ACCEPTED"), out, "dependency_quarantine")
    return screened


def validate_catalog(spark: SparkSession, location: str) -> DataFrame:
    """Counts rule breaks per table and writes a clean copy plus a quarantine of offending rows."""
    cat = _catalog(spark, location)
    out = fresh_location(spark, "validated")
    flagged = {}
    for table in SNAPSHOT_TABLES:
        rows = materialize(integrity.flagged_rows(cat, table))
        flagged[table] = rows
        write_table(rows.where(F.size("_rules") == 0).drop("_rules"), join_path(out, "clean"), table)
        write_table(
            rows.where(F.size("_rules") > 0).withColumnRenamed("_rules", "rules").withColumn("table_name", F.lit(table)),
            join_path(out, "quarantine"),
            table,
        )
    return integrity.validate_counts(flagged)


def import_catalog(spark: SparkSession, location: str) -> DataFrame:
    """Loads the raw tables row by row as the schema and its triggers would; counts rows per outcome.

    Admitted rows form a catalog that breaks no rule; refused rows are kept with their table and outcome.
    """
    judged = admission.judge_rows(_catalog(spark, location))
    out = fresh_location(spark, "imported")
    for table, rows in judged.items():
        write_table(rows.where("outcome = 'ADMITTED'").drop("outcome"), join_path(out, "admitted"), table)
        refused = rows.where("outcome != 'ADMITTED'").withColumn("table_name", F.lit(table))
        write_table(refused, join_path(out, "quarantine"), table)
    counts = [rows.groupBy(F.lit(table).alias("table_name"), "outcome").agg(F.count(F.lit(1)).alias("n_rows")) for table, rows in judged.items()]
    return reduce(DataFrame.unionByName, counts)


def load_catalog_counts(spark: SparkSession, location: str) -> DataFrame:
    """Typed scan of all twelve tables, registered for SQL; stored row counts per table."""
    return table_row_counts(_catalog(spark, location))


def reload_catalog(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Writes the snapshot tables afresh, carrying the audit log forward, as the newest version below ``target``.

    A reload never overwrites: it adds a new version folder, and ``latest_reload``
    gives the newest complete one, which replaces earlier reloads for readers.
    """
    cat = _catalog(spark, location)
    target = target or fresh_location(spark, "reload")
    if target.rstrip("/") == location.rstrip("/"):
        raise ValueError("a reload must write to a location other than the one it reads")
    version = new_version(target)
    # The audit log is written last, so a version is complete once it is there.
    for table in SNAPSHOT_TABLES:
        write_table(cat.table(table), version, table)
    written = load_catalog(spark, version, feeds=False, register=False)
    return table_row_counts(written, SNAPSHOT_TABLES).withColumnRenamed("row_count", "rows_written")


def latest_reload(spark: SparkSession, target: str) -> str | None:
    """Folder of the newest complete reload below ``target``."""
    return latest_complete(spark, target, "version=", marker="install_audit_log.parquet")


def merge_conflict_reports(spark: SparkSession, location: str) -> DataFrame:
    cat = _catalog(spark, location)
    out = fresh_location(spark, "merged_conflicts")
    write_table(feeds.merge_conflict_reports(cat), out, "conflict_pair")
    return _read(spark, out, "conflict_pair")


def dedupe_change_requests(spark: SparkSession, location: str) -> DataFrame:
    cat = _catalog(spark, location)
    out = fresh_location(spark, "clean_requests")
    write_table(feeds.dedupe_change_requests(cat), out, "change_request")
    return _read(spark, out, "change_request")


def quarantine_change_requests(spark: SparkSession, location: str) -> DataFrame:
    """Writes quarantined requests with their problems and passes the others on unchanged."""
    cat = _catalog(spark, location)
    checked = materialize(feeds.request_problems(cat))
    out = fresh_location(spark, "request_quarantine")
    write_table(checked.where(F.size("problems") > 0), out, "quarantine")
    passed = checked.where(F.size("problems") == 0).withColumn("op", F.col("stored_op"))
    write_table(passed.select(*cat.change_request.columns), out, "change_request")
    return _read(spark, out, "quarantine").select("seq", F.explode("problems").alias("problem"))


late_change_requests = _report(feeds.late_change_requests)


# --- applying changes ---------------------------------------------------------


def _write_changes(
    spark: SparkSession, cat: Catalog, verdicts: DataFrame, name: str, quarantine: bool = False, atomic: bool = False
) -> str:
    """Persist verdicts, the next install table and the appended audit rows of one replay."""
    out = fresh_location(spark, name)
    write_table(verdicts, out, "verdicts")
    saved = _read(spark, out, "verdicts")
    write_table(replay.next_installs(cat.environment_package, saved, atomic), out, "environment_package")
    write_table(
        replay.audit_entries(cat.install_audit_log, saved).drop("seq"), out, "install_audit_log", mode="append"
    )
    if quarantine:
        write_table(
            saved.where(F.col("verdict").isin("INVALID_OP", "UNKNOWN_ENV", "UNKNOWN_VERSION")),
            out,
            "request_quarantine",
        )
    return out


def replay_change_requests(spark: SparkSession, location: str) -> DataFrame:
    cat = _catalog(spark, location)
    out = _write_changes(spark, cat, replay.replay_change_requests(cat), "replay", quarantine=True)
    return _read(spark, out, "verdicts").select("seq", "env_id", "version_id", "op", "verdict")


def next_install_snapshot(spark: SparkSession, location: str) -> DataFrame:
    cat = _catalog(spark, location)
    out = _write_changes(spark, cat, replay.replay_change_requests(cat), "replay")
    return _read(spark, out, "environment_package")


def replay_audit_entries(spark: SparkSession, location: str) -> DataFrame:
    cat = _catalog(spark, location)
    verdicts = materialize(replay.replay_change_requests(cat))
    entries = materialize(replay.audit_entries(cat.install_audit_log, verdicts))
    out = fresh_location(spark, "replay_audit")
    write_table(entries.drop("seq"), out, "install_audit_log", mode="append")
    return entries


def replay_outcome_counts(spark: SparkSession, location: str) -> DataFrame:
    return replay.outcome_counts(replay.replay_change_requests(_catalog(spark, location)))


def blocked_install_counts(spark: SparkSession, location: str) -> DataFrame:
    return replay.blocked_install_counts(replay.replay_change_requests(_catalog(spark, location)))


def apply_installs(spark: SparkSession, location: str) -> DataFrame:
    cat = _catalog(spark, location)
    out = _write_changes(spark, cat, replay.apply_installs(cat), "installs")
    return _read(spark, out, "verdicts").select("seq", "env_id", "version_id", "verdict")


def apply_removals(spark: SparkSession, location: str) -> DataFrame:
    cat = _catalog(spark, location)
    out = _write_changes(spark, cat, replay.apply_removals(cat), "removals")
    return _read(spark, out, "verdicts").select("seq", "env_id", "version_id", "verdict")


def apply_atomic_installs(spark: SparkSession, location: str) -> DataFrame:
    cat = _catalog(spark, location)
    out = _write_changes(spark, cat, replay.apply_atomic_installs(cat), "atomic", atomic=True)
    return _read(spark, out, "verdicts").select("seq", "txn_id", "env_id", "version_id", "verdict")


def create_environments(spark: SparkSession, location: str) -> DataFrame:
    cat = _catalog(spark, location)
    made = provisioning.create_environments(cat)
    out = fresh_location(spark, "new_environments")
    write_table(made.verdicts, out, "env_setup_verdicts")
    write_table(made.environments, out, "environment", mode="append")
    write_table(made.installs, out, "environment_package", mode="append")
    write_table(made.audit, out, "install_audit_log", mode="append")
    return _read(spark, out, "env_setup_verdicts")


def register_versions(spark: SparkSession, location: str) -> DataFrame:
    cat = _catalog(spark, location)
    made = provisioning.register_versions(cat)
    out = fresh_location(spark, "new_versions")
    write_table(made.verdicts, out, "version_submission_verdicts")
    write_table(made.versions, out, "package_version", mode="append")
    write_table(made.dependencies, out, "version_dependency", mode="append")
    return _read(spark, out, "version_submission_verdicts")


def _write_upkeep(spark: SparkSession, cat: Catalog, changes: upkeep.InstallChanges, name: str) -> DataFrame:
    """Persist what an upkeep job decided, the next install table and the appended audit rows."""
    out = fresh_location(spark, name)
    write_table(changes.report, out, name)
    write_table(upkeep.changed_installs(cat.environment_package, changes), out, "environment_package")
    write_table(upkeep.change_entries(cat.install_audit_log, changes), out, "install_audit_log", mode="append")
    return _read(spark, out, name)


def upgrade_environments(spark: SparkSession, location: str) -> DataFrame:
    cat = _catalog(spark, location)
    return _write_upkeep(spark, cat, upkeep.upgrade_environments(cat), "upgrades")


def install_missing_dependencies(spark: SparkSession, location: str) -> DataFrame:
    cat = _catalog(spark, location)
    return _write_upkeep(spark, cat, upkeep.install_missing_dependencies(cat), "missing_dependencies")


def reconcile_audit_log(spark: SparkSession, location: str) -> DataFrame:
    """Writes the audit rows that untracked loads and cascaded deletes left out."""
    cat = _catalog(spark, location)
    out = fresh_location(spark, "reconciled_audit")
    write_table(audit_ops.missing_audit_entries(cat), out, "install_audit_log", mode="append")
    return _read(spark, out, "install_audit_log")


assign_environment_ids = _report(provisioning.assign_environment_ids)


def _write_reduced(spark: SparkSession, cat: Catalog, tables: tuple[str, ...], name: str) -> DataFrame:
    out = fresh_location(spark, name)
    for table in tables:
        if table != "install_audit_log":
            write_table(cat.table(table), out, table)
    written = {t: (_read(spark, out, t) if t != "install_audit_log" else cat.install_audit_log) for t in tables}
    reduced = cat.replace(**written)
    return table_row_counts(reduced, tables).withColumnRenamed("row_count", "rows_left")


def cascade_delete_packages(spark: SparkSession, location: str) -> DataFrame:
    cat = provisioning.cascade_delete_packages(_catalog(spark, location))
    tables = ("software_package", "package_version", "environment_package", "version_dependency", "conflict_pair", "install_audit_log")
    return _write_reduced(spark, cat, tables, "without_packages")


def cascade_delete_users(spark: SparkSession, location: str) -> DataFrame:
    cat = provisioning.cascade_delete_users(_catalog(spark, location))
    tables = ("app_user", "environment", "environment_package", "install_audit_log")
    return _write_reduced(spark, cat, tables, "without_users")


def cascade_delete_environments_and_versions(spark: SparkSession, location: str) -> DataFrame:
    """Deletes the newest environment and two versions."""
    cat = _catalog(spark, location)
    newest = cat.environment.agg(F.max("env_id").alias("env_id"))
    cat = provisioning.cascade_delete_versions(provisioning.cascade_delete_environments(cat, newest))
    tables = ("environment", "package_version", "environment_package", "version_dependency", "conflict_pair", "install_audit_log")
    return _write_reduced(spark, cat, tables, "without_environments_and_versions")


def advance_catalog(spark: SparkSession, location: str, feed_location: str | None = None, target: str | None = None) -> DataFrame:
    """Applies all change feeds to the stored catalog and writes the next one as the newest version below ``target``.

    ``feed_location`` is where the feeds are, by default beside the catalog. ``latest_reload`` gives the
    folder written, which every job that needs no feed, and the next run, can read.
    """
    cat = _catalog(spark, location)
    if feed_location is not None:
        cat = cat.replace(**{name: read_table(spark, feed_location, name) for name in FEED_TABLES})
    moved = advance.apply_feeds(cat)
    version = new_version(target or fresh_location(spark, "next_catalog"))
    for table in SNAPSHOT_TABLES:
        write_table(moved.table(table).select(SCHEMAS[table].names), version, table)
    after = table_row_counts(load_catalog(spark, version, register=False), SNAPSHOT_TABLES).withColumnRenamed("row_count", "rows_after")
    before = table_row_counts(cat, SNAPSHOT_TABLES).withColumnRenamed("row_count", "rows_before")
    return before.join(after, "table_name")


# --- streaming ----------------------------------------------------------------


def stream_change_requests(spark: SparkSession, location: str) -> DataFrame:
    from pkgfleet.streaming.changes import run_change_stream

    cat = _catalog(spark, location)
    out = fresh_location(spark, "change_stream")
    run_change_stream(spark, cat, location, out)
    from pkgfleet.streaming.changes import stream_verdicts

    return stream_verdicts(spark, out)


def stream_hourly_request_counts(spark: SparkSession, location: str) -> DataFrame:
    from pkgfleet.streaming.hourly import hourly_counts_result, run_hourly_counts

    out = fresh_location(spark, "hourly_counts")
    run_hourly_counts(spark, location, out)
    return hourly_counts_result(spark, out)

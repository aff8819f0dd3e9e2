"""Appends, all-or-nothing catalog writes and cascading deletes.

New environments with their base installs, and new versions with their
dependency rows, are accepted or refused per request group (``txn_id``): a
refused group contributes no row anywhere. Deletes follow the catalog's
cascading references; the audit log is history and is never touched by them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pkgfleet.functions.conflicts import partner_pairs
from pkgfleet.functions.counting import distinct_counts
from pkgfleet.functions.sequencing import assign_ids, fill_ids
from pkgfleet.operators.audit import utc_day
from pkgfleet.schema import DEFAULTS, SCHEMAS
from pkgfleet.sources.catalog import Catalog


@dataclass(frozen=True)
class EnvironmentCreation:
    verdicts: DataFrame  # txn_id, verdict, env_id, n_installs
    environments: DataFrame  # rows to append to environment
    installs: DataFrame  # rows to append to environment_package
    audit: DataFrame  # rows to append to install_audit_log


@dataclass(frozen=True)
class VersionRegistration:
    verdicts: DataFrame  # txn_id, verdict, version_id, n_dependencies
    versions: DataFrame  # rows to append to package_version
    dependencies: DataFrame  # rows to append to version_dependency


def complete_rows(table: str, rows: DataFrame) -> DataFrame:
    """``rows`` in the columns of ``table``: omitted ones take their default, explicit nulls stay null."""
    unknown = set(rows.columns) - set(SCHEMAS[table].names)
    if unknown:
        raise ValueError(f"table {table} has no column {', '.join(sorted(unknown))}")
    defaults = DEFAULTS.get(table, {})
    return rows.select(
        *[(F.col(f.name) if f.name in rows.columns else F.expr(defaults.get(f.name, "null"))).cast(f.dataType).alias(f.name) for f in SCHEMAS[table]]
    )


def append_rows(cat: Catalog, table: str, rows: DataFrame) -> Catalog:
    """The catalog with ``rows`` added to ``table`` as they are; nothing is checked, dropped or merged."""
    return cat.replace(**{table: cat.table(table).unionByName(complete_rows(table, rows))})


def assign_environment_ids(cat: Catalog) -> DataFrame:
    """``env_id, txn_id`` of environments to add: lost ones return under their own id, requested ones get new ids.

    An environment is lost when installs refer to it but it is not stored; its
    ``txn_id`` is null. New ids continue above every stored and returning id, in the order of ``txn_id``.
    """
    stored = cat.environment.select("env_id")
    held = cat.environment_package.where(F.col("env_id").isNotNull()).select("env_id").distinct()
    lost = held.join(stored, "env_id", "left_anti").withColumn("txn_id", F.lit(None).cast("long"))
    asked = cat.table("env_setup_request").select(F.lit(None).cast("long").alias("env_id"), "txn_id").distinct()
    return fill_ids(lost.unionByName(asked), "env_id", "txn_id", stored.agg(F.max("env_id")).scalar())


def create_environments(cat: Catalog, requests: DataFrame | None = None) -> EnvironmentCreation:
    """Validate each requested environment group and number the created ones after the largest env_id."""
    req = requests if requests is not None else cat.table("env_setup_request")
    ver_ok = cat.package_version.select("version_id").distinct().withColumn("_ver_ok", F.lit(True))
    rows = req.join(ver_ok, "version_id", "left")
    groups = rows.groupBy("txn_id").agg(
        F.min("user_id").alias("user_id"),
        F.max("user_id").alias("_user_hi"),
        F.min("env_name").alias("env_name"),
        F.max("env_name").alias("_name_hi"),
        F.max(F.col("version_id").isNull() | F.col("_ver_ok").isNull()).alias("_bad_version"),
        F.count("version_id").alias("_n_versions"),
        F.min("requested_at").alias("_first_at"),
    )
    groups = groups.join(distinct_counts(req, ["txn_id"], "version_id", "_n_distinct"), "txn_id", "left").withColumn(
        "_n_distinct", F.coalesce("_n_distinct", F.lit(0))
    )
    pairs = req.where(F.col("version_id").isNotNull()).select("txn_id", "version_id").distinct()
    clashing = (
        pairs.join(partner_pairs(cat.conflict_pair), "version_id")
        .join(pairs.withColumnRenamed("version_id", "partner_id"), ["txn_id", "partner_id"], "left_semi")
        .select("txn_id")
        .distinct()
        .withColumn("_conflict", F.lit(True))
    )
    users = cat.app_user.select("user_id").distinct().withColumn("_user_ok", F.lit(True))
    verdict = (
        F.when((F.col("user_id") != F.col("_user_hi")) | (F.col("env_name") != F.col("_name_hi")), F.lit("INCONSISTENT"))
        .when(F.col("_user_ok").isNull(), F.lit("UNKNOWN_USER"))
        .when(F.col("_bad_version"), F.lit("UNKNOWN_VERSION"))
        .when(F.col("_n_versions") > F.col("_n_distinct"), F.lit("REPEATED_VERSION"))
        .when(F.col("_conflict").isNotNull(), F.lit("CONFLICT"))
        .otherwise(F.lit("CREATED"))
    )
    judged = groups.join(users, "user_id", "left").join(clashing, "txn_id", "left").withColumn("verdict", verdict)
    start = cat.environment.agg(F.max("env_id")).scalar()
    created = assign_ids(judged.where(F.col("verdict") == "CREATED"), "txn_id", start, "env_id")
    verdicts = (
        judged.join(created.select("txn_id", "env_id"), "txn_id", "left")
        .select(
            "txn_id",
            "verdict",
            "env_id",
            F.when(F.col("verdict") == "CREATED", F.col("_n_distinct")).otherwise(F.lit(0)).cast("long").alias("n_installs"),
        )
    )
    environments = created.select("env_id", "user_id", "env_name", utc_day("_first_at").alias("created_at"))
    installs = (
        pairs.join(created.select("txn_id", "env_id", "_first_at"), "txn_id")
        .select("env_id", "version_id", F.lit(1).cast("int").alias("is_active"), "_first_at")
    )
    audit_start = cat.install_audit_log.agg(F.max("audit_id")).scalar()
    audit = assign_ids(installs, ["env_id", "version_id"], audit_start, "audit_id").select(
        "audit_id",
        "env_id",
        "version_id",
        F.lit("INSTALLED").alias("action"),
        F.col("_first_at").alias("action_timestamp"),
    )
    return EnvironmentCreation(verdicts, environments, installs.drop("_first_at"), audit)


def register_versions(cat: Catalog, submissions: DataFrame | None = None) -> VersionRegistration:
    """Validate each submitted version group and number the registered ones after the largest version_id."""
    sub = submissions if submissions is not None else cat.table("version_submission")
    pkg_ok = cat.software_package.select("package_id").distinct()
    req_ok = pkg_ok.select(F.col("package_id").alias("required_package_id"), F.lit(True).alias("_req_ok"))
    rows = sub.join(req_ok, "required_package_id", "left")
    req = F.col("required_package_id")
    groups = rows.groupBy("txn_id").agg(
        F.min("package_id").alias("package_id"),
        F.max("package_id").alias("_pkg_hi"),
        F.min("version_no").alias("version_no"),
        F.max("version_no").alias("_no_hi"),
        F.min("release_date").alias("release_date"),
        F.max("release_date").alias("_date_hi"),
        F.count("release_date").alias("_n_dates"),
        F.count(F.lit(1)).alias("_n"),
        F.max(F.coalesce(req == F.col("package_id"), F.lit(False))).alias("_self"),
        F.max(req.isNotNull() & F.col("_req_ok").isNull()).alias("_bad_req"),
        F.count(req).alias("_n_req"),
    )
    groups = groups.join(distinct_counts(sub, ["txn_id"], "required_package_id", "_n_req_distinct"), "txn_id", "left").withColumn(
        "_n_req_distinct", F.coalesce("_n_req_distinct", F.lit(0))
    )
    inconsistent = (
        (F.col("package_id") != F.col("_pkg_hi"))
        | (F.col("version_no") != F.col("_no_hi"))
        | ((F.col("_n_dates") > 0) & (F.col("_n_dates") < F.col("_n")))
        | F.coalesce(F.col("release_date") != F.col("_date_hi"), F.lit(False))
    )
    verdict = (
        F.when(inconsistent, F.lit("INCONSISTENT"))
        .when(F.col("_pkg_ok").isNull(), F.lit("UNKNOWN_PACKAGE"))
        .when(F.col("_self"), F.lit("SELF_DEPENDENCY"))
        .when(F.col("_bad_req"), F.lit("UNKNOWN_REQUIRED"))
        .when(F.col("_n_req") > F.col("_n_req_distinct"), F.lit("DUPLICATE"))
        .otherwise(F.lit("REGISTERED"))
    )
    judged = groups.join(pkg_ok.withColumn("_pkg_ok", F.lit(True)), "package_id", "left").withColumn("verdict", verdict)
    start = cat.package_version.agg(F.max("version_id")).scalar()
    registered = assign_ids(judged.where(F.col("verdict") == "REGISTERED"), "txn_id", start, "version_id")
    verdicts = judged.join(registered.select("txn_id", "version_id"), "txn_id", "left").select(
        "txn_id",
        "verdict",
        "version_id",
        F.when(F.col("verdict") == "REGISTERED", F.col("_n_req_distinct")).otherwise(F.lit(0)).cast("long").alias("n_dependencies"),
    )
    versions = registered.select("version_id", "package_id", "version_no", "release_date")
    dependencies = sub.where(req.isNotNull()).join(registered.select("txn_id", "version_id"), "txn_id").select(
        F.col("version_id").alias("dependent_version_id"), "required_package_id", "constraint_desc"
    )
    return VersionRegistration(verdicts, versions, dependencies)


def _ids(values, name: str, spark) -> DataFrame:
    if isinstance(values, DataFrame):
        return values.select(F.col(values.columns[0]).cast("long").alias(name)).distinct()
    return spark.createDataFrame([(int(v),) for v in values], f"{name} bigint")


def cascade_delete_packages(cat: Catalog, packages=(2, 3, 5)) -> Catalog:
    """Delete packages and every row referring to them through cascading references."""
    doomed_pkgs = _ids(packages, "package_id", cat.spark)
    doomed_versions = cat.package_version.join(doomed_pkgs, "package_id", "left_semi").select("version_id")
    return cat.replace(
        software_package=cat.software_package.join(doomed_pkgs, "package_id", "left_anti"),
        package_version=cat.package_version.join(doomed_pkgs, "package_id", "left_anti"),
        environment_package=cat.environment_package.join(doomed_versions, "version_id", "left_anti"),
        version_dependency=cat.version_dependency.join(
            doomed_versions.withColumnRenamed("version_id", "dependent_version_id"), "dependent_version_id", "left_anti"
        ).join(doomed_pkgs.withColumnRenamed("package_id", "required_package_id"), "required_package_id", "left_anti"),
        conflict_pair=cat.conflict_pair.join(
            doomed_versions.withColumnRenamed("version_id", "version_id_1"), "version_id_1", "left_anti"
        ).join(doomed_versions.withColumnRenamed("version_id", "version_id_2"), "version_id_2", "left_anti"),
    )


def cascade_delete_users(cat: Catalog, users=(1,)) -> Catalog:
    """Delete users with their environments and those environments' installs."""
    doomed_users = _ids(users, "user_id", cat.spark)
    doomed_envs = cat.environment.join(doomed_users, "user_id", "left_semi").select("env_id")
    return cat.replace(
        app_user=cat.app_user.join(doomed_users, "user_id", "left_anti"),
        environment=cat.environment.join(doomed_users, "user_id", "left_anti"),
        environment_package=cat.environment_package.join(doomed_envs, "env_id", "left_anti"),
    )


def cascade_delete_environments(cat: Catalog, environments) -> Catalog:
    """Delete environments with their installs."""
    doomed = _ids(environments, "env_id", cat.spark)
    return cat.replace(
        environment=cat.environment.join(doomed, "env_id", "left_anti"),
        environment_package=cat.environment_package.join(doomed, "env_id", "left_anti"),
    )


def cascade_delete_versions(cat: Catalog, versions=(1, 42)) -> Catalog:
    """Delete versions with their installs, dependency rows and conflicts; their packages stay."""
    doomed = _ids(versions, "version_id", cat.spark)
    conflicts = cat.conflict_pair
    for side in ("version_id_1", "version_id_2"):
        conflicts = conflicts.join(doomed.withColumnRenamed("version_id", side), side, "left_anti")
    return cat.replace(
        package_version=cat.package_version.join(doomed, "version_id", "left_anti"),
        environment_package=cat.environment_package.join(doomed, "version_id", "left_anti"),
        version_dependency=cat.version_dependency.join(
            doomed.withColumnRenamed("version_id", "dependent_version_id"), "dependent_version_id", "left_anti"
        ),
        conflict_pair=conflicts,
    )

"""Read-only reports over the catalog: searches, lookups, joins and aggregates.

Every function takes a ``Catalog`` and returns a lazy DataFrame. Installs are
the distinct ``(env_id, version_id)`` pairs of ``environment_package`` unless a
report says otherwise; text compares ignoring case and accents through the
fold key of ``pkgfleet.functions.text``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pkgfleet.functions.conflicts import canonical_pairs, held_together, partner_pairs
from pkgfleet.functions.counting import distinct_counts
from pkgfleet.functions.text import fold, fold_text, like_regex
from pkgfleet.sources.catalog import Catalog
from pkgfleet.sources.locations import materialize


def installs(cat: Catalog) -> DataFrame:
    """Distinct ``(env_id, version_id)`` pairs, any ``is_active``."""
    return cat.environment_package.select("env_id", "version_id").distinct()


def install_flags(cat: Catalog) -> DataFrame:
    """Distinct installs with ``active``: some row of the pair has ``is_active = 1``."""
    return cat.environment_package.groupBy("env_id", "version_id").agg(
        F.max(F.coalesce(F.col("is_active") == 1, F.lit(False))).alias("active")
    )


# --- searches and lookups -------------------------------------------------


def search_descriptions(cat: Catalog, keyword: str = "graphics") -> DataFrame:
    """Packages whose description contains ``keyword`` as literal text, ignoring case and accents."""
    key = fold(keyword)
    return cat.software_package.where(fold_text("description").contains(F.lit(key))).select(
        "package_id", "package_name", "description"
    )


def search_names(cat: Catalog, keyword: str = "lum") -> DataFrame:
    """Packages whose name matches ``%keyword%``; ``%`` and ``_`` in the keyword are wildcards."""
    if not keyword:
        raise ValueError("search keyword must not be empty")
    pattern = like_regex(fold(keyword))
    return cat.software_package.where(fold_text("package_name").rlike(pattern)).select(
        "package_id", "package_name", "description"
    )


def versions_released_between(
    cat: Catalog, start: dt.date | str = "2025-01-01", end: dt.date | str = "2025-12-31"
) -> DataFrame:
    """Versions released within ``[start, end]``; null dates never qualify."""
    lo = start if isinstance(start, dt.date) else dt.date.fromisoformat(start)
    hi = end if isinstance(end, dt.date) else dt.date.fromisoformat(end)
    return cat.package_version.where(F.col("release_date").between(F.lit(lo), F.lit(hi))).select(
        "version_id", "version_no"
    )


def installs_of_environment(cat: Catalog, env_id: int = 1) -> DataFrame:
    """Stored install rows of one environment, repeats and inactive rows included."""
    return cat.environment_package.where(F.col("env_id") == F.lit(env_id)).select(
        "env_id", "version_id", "is_active"
    )


def environments_by_name(cat: Catalog, name: str = "shared_ci_runner") -> DataFrame:
    """Environments whose name equals ``name`` ignoring case and accents (spaces count)."""
    return cat.environment.where(fold_text("env_name") == F.lit(fold(name))).select(
        "env_id", "user_id", "env_name", "created_at"
    )


def versions_by_number(cat: Catalog, version_no: str = "1.0.0") -> DataFrame:
    """Versions whose number text equals ``version_no`` ignoring case and accents."""
    return cat.package_version.where(fold_text("version_no") == F.lit(fold(version_no))).select(
        "version_id", "package_id", "version_no", "release_date"
    )


# --- aggregates -----------------------------------------------------------


def install_counts(cat: Catalog) -> DataFrame:
    """Distinct installed versions per ``env_id`` of ``environment_package``."""
    return distinct_counts(cat.environment_package, ["env_id"], "version_id", "installed_count")


def oversized_environments(cat: Catalog, threshold: int = 50) -> DataFrame:
    """Environments with strictly more than ``threshold`` installed versions."""
    return install_counts(cat).where(F.col("installed_count") > F.lit(threshold))


def most_versioned_packages(cat: Catalog) -> DataFrame:
    """Every package whose version count equals the largest count (all ties)."""
    counts = cat.package_version.groupBy("package_id").agg(F.count(F.lit(1)).alias("version_count"))
    top = counts.agg(F.max("version_count")).scalar()
    return counts.where(F.col("version_count") == top)


def max_ids(cat: Catalog) -> DataFrame:
    """Largest stored id of each numbered table; null for an empty table."""
    from pkgfleet.schema import ID_COLUMNS

    parts = [
        cat.table(t).agg(F.max(c).alias("max_id")).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("id_column"), "max_id"
        )
        for t, c in ID_COLUMNS.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def environment_summary(cat: Catalog) -> DataFrame:
    """Install totals per environment name (names merged ignoring case and accents)."""
    per_env = distinct_counts(
        cat.environment_package.join(cat.environment.select("env_id"), "env_id", "left_semi"), ["env_id"], "version_id", "n"
    )
    names = cat.environment.select("env_id", "env_name", fold_text("env_name").alias("_key"))
    return (
        names.join(per_env, "env_id", "left")
        .groupBy("_key")
        .agg(F.min("env_name").alias("env_name"), F.sum("n").alias("total_packages"))
        .where(F.col("total_packages").isNotNull())
        .select("env_name", "total_packages")
    )


def install_rollup(cat: Catalog) -> DataFrame:
    """Installs per (environment name, version number), subtotals per name and a grand total."""
    envs = cat.environment.select("env_id", "env_name", fold_text("env_name").alias("_ek"))
    vers = cat.package_version.select("version_id", "version_no", fold_text("version_no").alias("_vk"))
    detail = materialize(
        installs(cat)
        .join(envs, "env_id")
        .join(vers, "version_id")
        .groupBy("_ek", "_vk")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("env_name").alias("_en"), F.min("version_no").alias("_vn"))
    )
    rolled = detail.rollup("_ek", "_vk").agg(F.sum("_n").alias("count"), F.grouping("_ek").alias("_ge"), F.grouping("_vk").alias("_gv"))
    # One spelling for each name and each number, in detail rows and totals alike.
    for key, spelling in (("_ek", "_en"), ("_vk", "_vn")):
        rolled = rolled.join(detail.groupBy(key).agg(F.min(spelling).alias(spelling)), key, "left")
    return rolled.select(
        F.when(F.col("_ge") == 0, F.col("_en")).alias("env_name"),
        F.when(F.col("_gv") == 0, F.col("_vn")).alias("version_no"),
        F.col("count").cast("long").alias("count"),
    )


def package_install_reach(cat: Catalog) -> DataFrame:
    """Per package: environments, active environments, owners and versions holding it."""
    flags = install_flags(cat).join(cat.package_version.select("version_id", "package_id"), "version_id")
    per_env = flags.groupBy("package_id", "env_id").agg(F.max("active").alias("active"))
    env_side = per_env.groupBy("package_id").agg(
        F.count(F.lit(1)).alias("environments"),
        F.sum(F.col("active").cast("long")).alias("active_environments"),
    )
    users = distinct_counts(per_env.join(cat.environment.select("env_id", "user_id"), "env_id"), ["package_id"], "user_id", "users")
    versions = distinct_counts(flags, ["package_id"], "version_id", "versions_installed")
    return (
        env_side.join(users, "package_id", "left")
        .join(versions, "package_id")
        .select(
            "package_id",
            "environments",
            "active_environments",
            F.coalesce("users", F.lit(0)).cast("long").alias("users"),
            "versions_installed",
        )
    )


def approx_package_reach(cat: Catalog, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct environments per package (relative std. error ``rsd``)."""
    inst = cat.environment_package.select("env_id", "version_id").join(
        cat.package_version.select("version_id", "package_id"), "version_id"
    )
    return inst.groupBy("package_id").agg(
        F.approx_count_distinct("env_id", rsd).cast("double").alias("environments_est")
    )


def approx_environment_size_quantiles(
    cat: Catalog, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of installed versions per environment, plus the exact maximum (q = 1.0)."""
    sizes = install_counts(cat)
    row = sizes.agg(
        F.percentile_approx("installed_count", list(quantiles), accuracy).alias("_qs"),
        F.max("installed_count").alias("_max"),
    )
    pairs = [F.struct(F.lit(float(q)).alias("q"), F.col("_qs")[i].alias("size")) for i, q in enumerate(quantiles)]
    pairs.append(F.struct(F.lit(1.0).alias("q"), F.col("_max").alias("size")))
    return (
        row.where(F.col("_max").isNotNull())
        .select(F.explode(F.array(*pairs)).alias("p"))
        .select(F.col("p.q").alias("q"), F.col("p.size").cast("long").alias("size"))
    )


# --- joins ----------------------------------------------------------------


def installed_packages(cat: Catalog) -> DataFrame:
    """Every stored install row named by environment, package and version number."""
    return (
        cat.environment_package.select("env_id", "version_id")
        .join(cat.environment.select("env_id", "env_name"), "env_id")
        .join(cat.package_version.select("version_id", "package_id", "version_no"), "version_id")
        .join(cat.software_package.select("package_id", "package_name"), "package_id")
        .select("env_id", "version_id", "env_name", "package_name", "version_no")
    )


def standalone_versions(cat: Catalog) -> DataFrame:
    """Versions that never appear as a dependent version."""
    deps = cat.version_dependency.select(F.col("dependent_version_id").alias("version_id"))
    return cat.package_version.join(deps, "version_id", "left_anti").select("version_id", "version_no")


def versions_in_every_environment(cat: Catalog) -> DataFrame:
    """Relational division: versions installed in every environment of ``environment``."""
    env_ids = cat.environment.select("env_id").distinct()
    total = env_ids.agg(F.count(F.lit(1))).scalar()
    held = distinct_counts(cat.environment_package.join(env_ids, "env_id", "left_semi"), ["version_id"], "env_id", "_n")
    return (
        cat.package_version.select("version_id")
        .join(held, "version_id", "left")
        .where(F.coalesce(F.col("_n"), F.lit(0)) == total)
        .select("version_id")
    )


def common_versions(cat: Catalog, env_a: int = 1, env_b: int = 2) -> DataFrame:
    """Versions installed in both environments (INTERSECT)."""
    ep = cat.environment_package
    a = ep.where(F.col("env_id") == F.lit(env_a)).select("version_id")
    b = ep.where(F.col("env_id") == F.lit(env_b)).select("version_id")
    return a.intersect(b)


def versions_only_in(cat: Catalog, env_a: int = 1, env_b: int = 2) -> DataFrame:
    """Versions installed in ``env_a`` and not in ``env_b`` (EXCEPT)."""
    ep = cat.environment_package
    a = ep.where(F.col("env_id") == F.lit(env_a)).select("version_id")
    b = ep.where(F.col("env_id") == F.lit(env_b)).select("version_id")
    return a.subtract(b)


def latest_versions(cat: Catalog) -> DataFrame:
    """Per package, every version released on its latest non-null release date."""
    latest = cat.package_version.groupBy("package_id").agg(F.max("release_date").alias("_latest"))
    return (
        cat.package_version.join(latest, "package_id")
        .where(F.col("release_date") == F.col("_latest"))
        .select("package_id", "version_id", "version_no", "release_date")
    )


def outdated_versions(cat: Catalog) -> DataFrame:
    """Versions released strictly before their package's latest non-null release date."""
    latest = cat.package_version.groupBy("package_id").agg(F.max("release_date").alias("_latest"))
    return (
        cat.package_version.join(latest, "package_id")
        .where(F.col("release_date") < F.col("_latest"))
        .select("version_id", "package_id", "version_no", "release_date")
    )


def _outdated_rows(cat: Catalog) -> DataFrame:
    return (
        installs(cat)
        .join(outdated_versions(cat), "version_id")
        .join(cat.software_package.select("package_id", "package_name"), "package_id")
        .join(cat.environment.select("env_id", "user_id", "env_name"), "env_id")
        .join(cat.app_user.select("user_id", "username"), "user_id")
    )


def outdated_installs(cat: Catalog) -> DataFrame:
    """Installs of versions older than their package's newest release, ordered by user and package."""
    rows = _outdated_rows(cat)
    return rows.orderBy(
        fold_text("username").asc_nulls_first(), fold_text("package_name").asc_nulls_first()
    ).select(
        "env_id",
        "version_id",
        "username",
        "env_name",
        "package_name",
        F.col("version_no").alias("installed_version"),
        F.col("release_date").alias("installed_date"),
    )


def outdated_by_user(cat: Catalog) -> DataFrame:
    """Per user: outdated installs, and the environments and packages they span."""
    rows = _outdated_rows(cat)
    totals = rows.groupBy("user_id").agg(
        F.min("username").alias("username"), F.count(F.lit(1)).alias("outdated_installs")
    )
    return (
        totals.join(distinct_counts(rows, ["user_id"], "env_id", "environments"), "user_id")
        .join(distinct_counts(rows, ["user_id"], "package_id", "packages"), "user_id")
        .select("user_id", "username", "outdated_installs", "environments", "packages")
    )


def upgrade_candidates(cat: Catalog) -> DataFrame:
    """Each outdated install with each newest version of its package, and whether it is blocked or present."""
    outdated = _outdated_rows(cat).select("env_id", "version_id", "package_id")
    targets = latest_versions(cat).select("package_id", F.col("version_id").alias("target_version_id"))
    cand = outdated.join(targets, "package_id").select("env_id", "version_id", "target_version_id")
    inst = installs(cat)
    wished = cand.select("env_id", F.col("target_version_id").alias("version_id")).distinct()
    # Two different blockers, or one that is not the install to be replaced, block an upgrade.
    blockers = (
        held_together(partner_pairs(cat.conflict_pair), wished, inst.withColumnRenamed("version_id", "partner_id"))
        .groupBy("env_id", F.col("version_id").alias("target_version_id"))
        .agg(F.min("partner_id").alias("_lo"), F.max("partner_id").alias("_hi"))
    )
    present = inst.select("env_id", F.col("version_id").alias("target_version_id")).withColumn(
        "already_installed", F.lit(True)
    )
    return (
        cand.join(blockers, ["env_id", "target_version_id"], "left")
        .join(present, ["env_id", "target_version_id"], "left")
        .select(
            "env_id",
            "version_id",
            "target_version_id",
            F.coalesce((F.col("_lo") != F.col("version_id")) | (F.col("_hi") != F.col("version_id")), F.lit(False)).alias("blocked"),
            F.coalesce("already_installed", F.lit(False)).alias("already_installed"),
        )
    )


def _held_conflicts(cat: Catalog, inst: DataFrame) -> DataFrame:
    """``(env_id, version_lo, version_hi)``: conflicts whose two versions are both among the distinct installs ``inst``."""
    lo, hi = (inst.withColumnRenamed("version_id", end) for end in ("version_lo", "version_hi"))
    return held_together(canonical_pairs(cat.conflict_pair), lo, hi, ("version_lo", "version_hi"))


def snapshot_conflicts(cat: Catalog) -> DataFrame:
    """Every stored conflict whose two versions share an environment, with both-active flag."""
    flags = install_flags(cat)
    lo = flags.select("env_id", F.col("version_id").alias("version_lo"), F.col("active").alias("_a1"))
    hi = flags.select("env_id", F.col("version_id").alias("version_hi"), F.col("active").alias("_a2"))
    return held_together(canonical_pairs(cat.conflict_pair), lo, hi, ("version_lo", "version_hi")).select(
        "env_id",
        F.col("version_lo").alias("version_id_1"),
        F.col("version_hi").alias("version_id_2"),
        (F.col("_a1") & F.col("_a2")).alias("both_active"),
    )


def active_conflicts(cat: Catalog) -> DataFrame:
    """Conflicting pairs both actively installed in one environment, named; names merge ignoring case."""
    active = (
        cat.environment_package.where(F.col("is_active") == 1).select("env_id", "version_id").distinct()
    )
    named = cat.package_version.select("version_id", "package_id", "version_no").join(
        cat.software_package.select("package_id", "package_name"), "package_id"
    )
    n1 = named.select(
        F.col("version_id").alias("version_lo"),
        F.col("package_name").alias("installed_pkg_1"),
        F.col("version_no").alias("version_1"),
    )
    n2 = named.select(
        F.col("version_id").alias("version_hi"),
        F.col("package_name").alias("conflicting_pkg_2"),
        F.col("version_no").alias("version_2"),
    )
    held = (
        _held_conflicts(cat, active)
        .join(cat.environment.select("env_id", "env_name"), "env_id")
        .join(n1, "version_lo")
        .join(n2, "version_hi")
    )
    cols = ["env_name", "installed_pkg_1", "version_1", "conflicting_pkg_2", "version_2"]
    keyed = held.select(*cols, *[fold_text(c).alias(f"_k{i}") for i, c in enumerate(cols)])
    return keyed.groupBy(*[f"_k{i}" for i in range(len(cols))]).agg(*[F.min(c).alias(c) for c in cols]).select(*cols)


def environment_health(cat: Catalog) -> DataFrame:
    """One line per environment: installs, active, outdated, held conflicts and unmet requirements."""
    from pkgfleet.operators.graph import unmet_dependencies

    flags = install_flags(cat)
    base = flags.groupBy("env_id").agg(
        F.count(F.lit(1)).alias("installs"),
        F.sum(F.col("active").cast("long")).alias("active_installs"),
    )
    outdated = (
        flags.join(outdated_versions(cat).select("version_id"), "version_id", "left_semi")
        .groupBy("env_id")
        .agg(F.count(F.lit(1)).alias("outdated"))
    )
    inst = flags.select("env_id", "version_id")
    conflicts = _held_conflicts(cat, inst).groupBy("env_id").agg(F.count(F.lit(1)).alias("conflicts"))
    unmet = unmet_dependencies(cat).groupBy("env_id").agg(F.count(F.lit(1)).alias("unmet"))
    out = cat.environment.select("env_id")
    for part in (base, outdated, conflicts, unmet):
        out = out.join(part, "env_id", "left")
    return out.select(
        "env_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("installs", "active_installs", "outdated", "conflicts", "unmet")],
    )


# --- listings for the install page ---------------------------------------


def list_environments(cat: Catalog) -> DataFrame:
    """All environments by id with the label ``Env <id>: <name>``."""
    return cat.environment.select(
        "env_id",
        "env_name",
        F.concat(F.lit("Env "), F.col("env_id").cast("string"), F.lit(": "), F.col("env_name")).alias("label"),
    ).orderBy("env_id")


def list_versions(cat: Catalog) -> DataFrame:
    """All versions of known packages, by package name then version text, with the label ``ID <id> - <name> (v<no>)``."""
    rows = cat.package_version.select("version_id", "package_id", "version_no").join(
        cat.software_package.select("package_id", "package_name"), "package_id"
    )
    return rows.orderBy(fold_text("package_name"), fold_text("version_no")).select(
        "version_id",
        "package_name",
        "version_no",
        F.concat(
            F.lit("ID "),
            F.col("version_id").cast("string"),
            F.lit(" - "),
            F.col("package_name"),
            F.lit(" (v"),
            F.col("version_no"),
            F.lit(")"),
        ).alias("label"),
    )

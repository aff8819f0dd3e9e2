"""Loading raw tables as the schema and its triggers would accept them, row by row.

Tables are loaded parents first, the rows of each in the order of their first two
columns. A row is refused if it breaks a column rule, refers to no admitted row,
makes a version require its own package, puts two conflicting versions into one
environment, or repeats a key of an admitted row. Refused rows affect no later
row: their children are orphans, and what they would have blocked may enter.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pkgfleet.functions.claims import refused_items
from pkgfleet.functions.conflicts import canonical_pairs, held_together
from pkgfleet.functions.text import fold_text, id_text
from pkgfleet.operators.integrity import column_rules, orphan_flags
from pkgfleet.schema import FOREIGN_KEYS, PRIMARY_KEYS, SCHEMAS, UNIQUE_TEXT
from pkgfleet.sources.catalog import Catalog
from pkgfleet.sources.locations import materialize

# Parents first; conflicts before the installs they forbid.
LOAD_ORDER = (
    "app_user",
    "software_package",
    "package_version",
    "environment",
    "version_dependency",
    "conflict_pair",
    "environment_package",
)


def _any(conditions: list[F.Column]) -> F.Column:
    return reduce(lambda a, b: a | b, conditions, F.lit(False))


def _clashing_installs(installs: DataFrame, conflict_pair: DataFrame) -> DataFrame:
    """``(env_id, version_id)`` refused when versions enter each environment in ascending order."""
    entering = installs.select("env_id", "version_id").distinct()
    lo, hi = (entering.withColumnRenamed("version_id", end) for end in ("version_lo", "version_hi"))
    clashes = held_together(canonical_pairs(conflict_pair), lo, hi, ("version_lo", "version_hi"))
    claims = clashes.select(
        F.explode(F.array("version_lo", "version_hi")).alias("version_id"), "env_id", F.struct("env_id", "version_lo", "version_hi").alias("key")
    ).select(F.struct("env_id", "version_id").alias("item"), "key")
    return refused_items(claims).select("item.*")


def _repeated_keys(rows: DataFrame, table: str) -> DataFrame:
    """``_at`` of the rows refused because an admitted row has one of their keys."""
    keys = {",".join(PRIMARY_KEYS[table]): id_text(*PRIMARY_KEYS[table])} | {c: fold_text(c) for c in UNIQUE_TEXT.get(table, ())}
    claims = [rows.select(F.col("_at").alias("item"), F.struct(F.lit(name).alias("name"), value.alias("value")).alias("key")) for name, value in keys.items()]
    return refused_items(reduce(DataFrame.unionByName, claims)).select(F.col("item").alias("_at"))


def _judged(cat: Catalog, table: str) -> DataFrame:
    """The stored rows of ``table`` with ``outcome``, given the admitted rows of its parents in ``cat``."""
    columns = [f.name for f in SCHEMAS[table].fields]
    orphan = _any([F.col(f"_orphan_{column}") for child, column, _, _ in FOREIGN_KEYS if child == table])
    outcome = F.when(_any([broken for _, _, broken in column_rules(table)]), "INVALID").when(orphan, "ORPHAN")
    rows = orphan_flags(cat, table)
    if table == "version_dependency":
        own = cat.package_version.select(F.col("version_id").alias("dependent_version_id"), F.col("package_id").alias("_own"))
        rows = rows.join(own, "dependent_version_id", "left")
        outcome = outcome.when(F.col("_own") == F.col("required_package_id"), "SELF_DEPENDENCY")
    # The row number only separates rows that agree in both columns.
    place = F.struct(*columns[:2], F.monotonically_increasing_id().alias("row"))
    rows = materialize(rows.select(*columns, outcome.alias("outcome"), place.alias("_at")))
    if table == "environment_package":
        clashing = _clashing_installs(rows.where("outcome is null"), cat.conflict_pair).withColumn("_clash", F.lit("CONFLICT"))
        rows = materialize(rows.join(clashing, ["env_id", "version_id"], "left").withColumn("outcome", F.coalesce("outcome", "_clash")).drop("_clash"))
    repeated = _repeated_keys(rows.where("outcome is null"), table).withColumn("_repeated", F.lit("DUPLICATE"))
    return rows.join(repeated, "_at", "left").select(*columns, F.coalesce("outcome", "_repeated", F.lit("ADMITTED")).alias("outcome"))


def judge_rows(cat: Catalog) -> dict[str, DataFrame]:
    """For each table of ``LOAD_ORDER``, its stored rows with ``outcome``.

    Outcomes, first match wins: INVALID, ORPHAN, SELF_DEPENDENCY, CONFLICT,
    DUPLICATE, ADMITTED.
    """
    judged = {}
    for table in LOAD_ORDER:
        judged[table] = materialize(_judged(cat, table))
        cat = cat.replace(**{table: judged[table].where("outcome = 'ADMITTED'").drop("outcome")})
    return judged

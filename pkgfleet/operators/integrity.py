"""Integrity checks over whole tables: keys, column rules, references, canonical conflicts.

The rules come from ``pkgfleet.schema``, so each check is written once and
covers every table. Each returns offending rows or keys instead of refusing
one row at a time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pkgfleet.functions.text import fold_text, id_text
from pkgfleet.schema import FOREIGN_KEYS, MAX_LENGTH, NULLABLE, PRIMARY_KEYS, SCHEMAS, SNAPSHOT_TABLES, UNIQUE_TEXT
from pkgfleet.sources.catalog import Catalog


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def key_violations(cat: Catalog) -> DataFrame:
    """Primary and unique key values held by two or more stored rows."""
    parts = []
    for table, cols in PRIMARY_KEYS.items():
        df = cat.table(table)
        nonnull = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        parts.append(
            df.where(nonnull)
            .groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
            .select(
                F.lit(table).alias("table_name"),
                F.lit(",".join(cols)).alias("key_name"),
                id_text(*cols).alias("key_value"),
                "n",
            )
        )
    for table, cols in UNIQUE_TEXT.items():
        df = cat.table(table)
        for col in cols:
            parts.append(
                df.where(F.col(col).isNotNull())
                .select(col, fold_text(col).alias("_k"))
                .groupBy("_k")
                .agg(F.min(col).alias("key_value"), F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1)
                .select(F.lit(table).alias("table_name"), F.lit(col).alias("key_name"), "key_value", "n")
            )
    return _union(parts)


def column_rules(table: str) -> list[tuple[str, str, F.Column]]:
    """(column, rule, failing condition) for one table."""
    rules = []
    nullable = NULLABLE.get(table, set())
    for field in SCHEMAS[table].fields:
        if field.name not in nullable:
            rules.append((field.name, "NOT_NULL", F.col(field.name).isNull()))
    for col, limit in MAX_LENGTH.get(table, {}).items():
        rules.append((col, "TOO_LONG", F.coalesce(F.char_length(col) > limit, F.lit(False))))
    if table == "conflict_pair":
        rules.append(
            ("version_id_1", "PAIR_ORDER", F.coalesce(F.col("version_id_1") >= F.col("version_id_2"), F.lit(False)))
        )
    return rules


def _failed_rules(table: str) -> F.Column:
    """Array of ``struct(column_name, rule)`` a row breaks (empty when clean)."""
    checks = [
        F.when(cond, F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule")))
        for col, rule, cond in column_rules(table)
    ]
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def column_violations(cat: Catalog) -> DataFrame:
    """Stored values breaking NOT_NULL, TOO_LONG or PAIR_ORDER, one scan per table."""
    parts = []
    for table in SNAPSHOT_TABLES:
        df = cat.table(table)
        parts.append(
            df.select(id_text(*PRIMARY_KEYS[table]).alias("key_value"), F.explode(_failed_rules(table)).alias("f"))
            .select(
                F.lit(table).alias("table_name"),
                "key_value",
                F.col("f.column_name").alias("column_name"),
                F.col("f.rule").alias("rule"),
            )
        )
    return _union(parts).distinct()


def orphan_flags(cat: Catalog, table: str) -> DataFrame:
    """The table with one boolean ``_orphan_<column>`` per foreign key it holds."""
    df = cat.table(table)
    for child, col, parent, pcol in FOREIGN_KEYS:
        if child != table:
            continue
        ids = cat.table(parent).select(F.col(pcol).alias(col)).distinct().withColumn(f"_has_{col}", F.lit(True))
        df = (
            df.join(ids, col, "left")
            .withColumn(f"_orphan_{col}", F.col(col).isNotNull() & F.col(f"_has_{col}").isNull())
            .drop(f"_has_{col}")
        )
    return df


def orphan_rows(cat: Catalog) -> DataFrame:
    """Rows whose foreign key value points at no row of the referenced table."""
    parts = []
    for child, col, parent, pcol in FOREIGN_KEYS:
        ids = cat.table(parent).select(F.col(pcol).alias(col)).distinct()
        parts.append(
            cat.table(child)
            .where(F.col(col).isNotNull())
            .join(ids, col, "left_anti")
            .select(
                F.lit(child).alias("table_name"),
                id_text(*PRIMARY_KEYS[child]).alias("key_value"),
                F.lit(col).alias("column_name"),
            )
        )
    return _union(parts).distinct()


def canonical_conflicts(cat: Catalog) -> DataFrame:
    """Stored conflicts with the lower id first, self-pairs dropped, one row per pair."""
    a, b = F.col("version_id_1"), F.col("version_id_2")
    return (
        cat.conflict_pair.where(a.isNotNull() & b.isNotNull() & (a != b))
        .select(F.least(a, b).alias("version_id_1"), F.greatest(a, b).alias("version_id_2"), "reason")
        .groupBy("version_id_1", "version_id_2")
        .agg(F.max("reason").alias("reason"), F.count(F.lit(1)).alias("n_rows"))
    )


def screen_dependencies(cat: Catalog) -> DataFrame:
    """A verdict for each distinct stored dependency declaration."""
    pairs = cat.version_dependency.groupBy("dependent_version_id", "required_package_id").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    versions = cat.package_version.select(
        F.col("version_id").alias("dependent_version_id"), F.col("package_id").alias("_own_pkg"), F.lit(True).alias("_known")
    )
    packages = cat.software_package.select(F.col("package_id").alias("required_package_id"), F.lit(True).alias("_pkg_ok")).distinct()
    verdict = (
        F.when(F.col("_known") & (F.col("_own_pkg") == F.col("required_package_id")), F.lit("SELF_DEPENDENCY"))
        .when(F.col("_known").isNull(), F.lit("UNKNOWN_VERSION"))
        .when(F.col("_pkg_ok").isNull(), F.lit("UNKNOWN_PACKAGE"))
        .when(F.col("n_rows") > 1, F.lit("DUPLICATE"))
        .otherwise(F.lit("ACCEPTED"))
    )
    return (
        pairs.join(versions, "dependent_version_id", "left")
        .join(packages, "required_package_id", "left")
        .select("dependent_version_id", "required_package_id", "n_rows", verdict.alias("verdict"))
    )


def flagged_rows(cat: Catalog, table: str) -> DataFrame:
    """The stored rows of ``table`` with ``_rules``: every rule each row breaks (empty when clean)."""
    df = orphan_flags(cat, table)
    rule_cols: list[F.Column] = []
    # Duplicate keys: the row's primary key or a unique text value is shared with
    # another row. Only keys held twice are joined back; nulls never match.
    pk = PRIMARY_KEYS[table]
    pk_ok = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in pk])
    dup_pk = (
        df.where(pk_ok).groupBy(*pk).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        .select(*pk, F.lit(True).alias("_dup_pk"))
    )
    df = df.join(dup_pk, list(pk), "left")
    dup = F.col("_dup_pk").isNotNull()
    for i, col in enumerate(UNIQUE_TEXT.get(table, ())):
        key = f"_uk{i}"
        df = df.withColumn(key, fold_text(col))
        dup_text = (
            df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
            .select(key, F.lit(True).alias(f"_dup{i}"))
        )
        df = df.join(dup_text, key, "left")
        dup = dup | F.col(f"_dup{i}").isNotNull()
    rule_cols.append(F.when(dup, F.lit("DUPLICATE_KEY")))
    for rule in ("NOT_NULL", "TOO_LONG", "PAIR_ORDER"):
        conds = [cond for _, r, cond in column_rules(table) if r == rule]
        if conds:
            rule_cols.append(F.when(reduce(lambda a, b: a | b, conds), F.lit(rule)))
    orphan = [F.col(f"_orphan_{col}") for child, col, _, _ in FOREIGN_KEYS if child == table]
    if orphan:
        rule_cols.append(F.when(reduce(lambda a, b: a | b, orphan), F.lit("ORPHAN")))
    cols = [f.name for f in SCHEMAS[table].fields]
    return df.select(*cols, F.filter(F.array(*rule_cols), lambda x: x.isNotNull()).alias("_rules"))


def validate_counts(flagged: dict[str, DataFrame]) -> DataFrame:
    """Per (table, rule): stored rows breaking the rule at least once."""
    parts = [
        df.select(F.explode("_rules").alias("rule"))
        .groupBy("rule")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(table).alias("table_name"), "rule", "n_rows")
        for table, df in flagged.items()
    ]
    return _union(parts)

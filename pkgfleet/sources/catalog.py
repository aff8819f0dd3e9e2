"""The catalog value: one immutable DataFrame per table, and its typed scan.

A write never mutates a catalog; it returns a new ``Catalog`` whose tables are
new DataFrames (often read back from a freshly written location).
"""

from __future__ import annotations

import dataclasses
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, LongType, ShortType, StructType

from pkgfleet.schema import ALL_TABLES, FEED_TABLES, SCHEMAS, SNAPSHOT_TABLES
from pkgfleet.sources.locations import join_path
from pkgfleet.sources.versions import exists

# Stored types that widen losslessly to a declared type.
_WIDENS_TO = {
    LongType(): (IntegerType(), ShortType(), ByteType()),
    IntegerType(): (ShortType(), ByteType()),
}


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


@dataclass(frozen=True)
class Catalog:
    """The eight snapshot tables and, when loaded, the four change feeds."""

    app_user: DataFrame
    software_package: DataFrame
    package_version: DataFrame
    environment: DataFrame
    environment_package: DataFrame
    version_dependency: DataFrame
    conflict_pair: DataFrame
    install_audit_log: DataFrame
    change_request: DataFrame | None = None
    env_setup_request: DataFrame | None = None
    version_submission: DataFrame | None = None
    conflict_report: DataFrame | None = None
    location: str | None = field(default=None, compare=False)

    def table(self, name: str) -> DataFrame:
        df = getattr(self, name)
        if df is None:
            raise KeyError(f"catalog has no table {name!r}")
        return df

    def replace(self, **tables: DataFrame) -> Catalog:
        return dataclasses.replace(self, **tables)

    @property
    def spark(self) -> SparkSession:
        return self.app_user.sparkSession

    def register_views(self) -> Catalog:
        """Register every table for SQL under its own name."""
        for name in ALL_TABLES:
            df = getattr(self, name)
            if df is not None:
                df.createOrReplaceTempView(name)
        return self


def table_path(location: str, name: str, fmt: str = "parquet") -> str:
    return join_path(location, f"{name}.{fmt}")


def feed_glob(location: str, name: str = "change_request", fmt: str = "parquet") -> str:
    """Path pattern of one table for a file stream source.

    A brace pattern makes the path a glob, so the stream source accepts a table
    stored as one file as well as a folder of files.
    """
    return join_path(location, "{" + f"{name}.{fmt}" + "}")


def read_table(spark: SparkSession, location: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table with its declared schema.

    The stored schema is taken from file metadata only and compared with the
    declaration; a missing column or an incompatible type raises
    ``SchemaMismatch`` naming the table. Extra stored columns are dropped.
    """
    declared: StructType = SCHEMAS[name]
    path = table_path(location, name, fmt)
    stored = {f.name: f.dataType for f in spark.read.format(fmt).load(path).schema.fields}
    exact = True
    for f in declared.fields:
        if f.name not in stored:
            raise SchemaMismatch(f"table {name}: missing column {f.name}")
        have = stored[f.name]
        if have != f.dataType:
            if have in _WIDENS_TO.get(f.dataType, ()):
                exact = False
            else:
                raise SchemaMismatch(
                    f"table {name}: column {f.name} is {have.simpleString()},"
                    f" declared {f.dataType.simpleString()}"
                )
    if exact:
        return spark.read.schema(declared).format(fmt).load(path)
    raw = spark.read.format(fmt).load(path)
    return raw.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


def load_catalog(
    spark: SparkSession,
    location: str,
    fmt: str = "parquet",
    feeds: bool = True,
    register: bool = True,
) -> Catalog:
    """Typed scan of the catalog at ``location`` (one ``<table>.<fmt>`` per table).

    A feed that is not stored there stays out of the catalog; using it raises ``KeyError``.
    """
    stored = [name for name in FEED_TABLES if feeds and exists(spark, table_path(location, name, fmt))]
    names = (*SNAPSHOT_TABLES, *stored)
    tables = {name: read_table(spark, location, name, fmt) for name in names}
    cat = Catalog(**tables, location=location)
    if register:
        cat.register_views()
    return cat


def table_row_counts(cat: Catalog, names=ALL_TABLES) -> DataFrame:
    """One row per table: ``table_name`` and ``row_count`` of stored rows."""
    parts = [
        cat.table(name).groupBy().agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in names
        if getattr(cat, name) is not None
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def write_table(df: DataFrame, location: str, name: str, fmt: str = "parquet", mode: str = "errorifexists") -> str:
    """Write one table below ``location``; by default refuse to overwrite."""
    path = table_path(location, name, fmt)
    df.write.mode(mode).format(fmt).save(path)
    return path

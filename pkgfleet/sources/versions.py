"""Append-only versioned folders.

Jobs that replace an earlier output (a catalog reload, a micro-batch that
Spark runs again after a failure) never overwrite or delete what is there.
Each write goes to a new, time-ordered subfolder, and readers take the newest
complete one; a folder is complete once its Parquet writes left ``_SUCCESS``.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

from pkgfleet.sources.locations import join_path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def children(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Names of the sub-folders of ``root`` starting with ``prefix``, sorted."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
    return sorted(n for n in names if n.startswith(prefix))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Parquet write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    fs, p = _fs(spark, join_path(path, "_SUCCESS"))
    return bool(fs.exists(p))


def new_version(root: str, prefix: str = "version=") -> str:
    """A new sub-folder of ``root`` that sorts after every earlier one."""
    return join_path(root, f"{prefix}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")


def first_complete(spark: SparkSession, root: str, prefix: str, marker: str | None = None) -> str | None:
    """The oldest complete version below ``root`` (all complete versions of one write are equal)."""
    for name in children(spark, root, prefix):
        path = join_path(root, name)
        if is_complete(spark, join_path(path, marker) if marker else path):
            return path
    return None


def latest_complete(spark: SparkSession, root: str, prefix: str, marker: str | None = None) -> str | None:
    """The newest complete version below ``root``, or None."""
    for name in reversed(children(spark, root, prefix)):
        path = join_path(root, name)
        if is_complete(spark, join_path(path, marker) if marker else path):
            return path
    return None

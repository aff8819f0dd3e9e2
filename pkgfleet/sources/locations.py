"""Where jobs write: fresh output folders under the session's shared work folder.

Written tables and checkpoints go below ``spark.checkpoint.dir`` so that every
executor can read them back after a task or executor is lost. A session
without that setting gets one only when it runs in local mode.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _checkpoint_setting(spark: SparkSession) -> str | None:
    directory = spark.sparkContext.getCheckpointDir()
    if directory:
        return directory
    return spark.conf.get("spark.checkpoint.dir", None) or None


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs and checkpoints.

    Uses ``spark.checkpoint.dir``. In local mode, when it is unset, a fresh
    folder is created and registered as the checkpoint directory.
    """
    directory = _checkpoint_setting(spark)
    if directory is None:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for job outputs and checkpoints"
            )
        directory = tempfile.mkdtemp(prefix="pkgfleet-")
        spark.sparkContext.setCheckpointDir(directory)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(directory)
    return directory


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the work root for one output of one run."""
    root = work_root(spark)
    return _join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def _join(root: str, leaf: str) -> str:
    if "://" in root:
        return root.rstrip("/") + "/" + leaf
    return os.path.join(root, leaf)


def join_path(root: str, *parts: str) -> str:
    """Join path segments, for local paths and URIs alike."""
    out = root
    for part in parts:
        out = _join(out, part)
    return out


def materialize(df: DataFrame, name: str = "rows") -> DataFrame:
    """Cut lineage by writing the rows as Parquet in the shared work folder and reading them back.

    Written rows are compressed, and a table of few rows is read back in few tasks
    however many parts it was put together from.
    """
    spark = df.sparkSession
    path = fresh_location(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class GrowingTable:
    """Rows that a job collects over several steps, stored together in one new folder and read as one table."""

    def __init__(self, first: DataFrame):
        self._schema = first.schema
        self._path = fresh_location(first.sparkSession, "collected")
        self.add(first)

    def add(self, more: DataFrame) -> None:
        """Store further rows; tables read before do not change."""
        more.select(self._schema.names).write.mode("append").parquet(self._path)
        self.rows = more.sparkSession.read.schema(self._schema).parquet(self._path)

"""Intermediate tables as Parquet in the session's shared work folder.

A written table cuts the lineage, survives lost executors and lets Spark plan
the next join with known sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from pkgfleet.sources.locations import materialize

#: Ranks rows without an id after all others.
LAST_ID = 2**63 - 1


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder and return the written rows."""
    return materialize(df, name)


def rank_id(column: str | Column) -> Column:
    """The id as a long that is never null; a missing id ranks last."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column.cast("long"), F.lit(LAST_ID))


def given_id(column: str | Column) -> Column:
    """Undo :func:`rank_id`."""
    column = F.col(column) if isinstance(column, str) else column
    return F.nullif(column, F.lit(LAST_ID))


def with_fields(df: DataFrame, **types: str) -> StructType:
    """The schema of ``df`` with further columns."""
    return StructType([*df.schema, *(StructField(name, DataType.fromDDL(kind)) for name, kind in types.items())])

"""Distinct counts that stay spread out when one group key is hot.

``count(distinct x)`` grouped by ``k`` sends every distinct ``(k, x)`` to the
task of ``k``; one hot key then lands on a single task. Here the distinct
pairs are found first, shuffled on both columns, and then counted with a
map-side partial count, so a hot key sends one partial count per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_counts(df: DataFrame, keys: list[str], col: str | F.Column, name: str) -> DataFrame:
    """``keys`` plus ``name``: the number of distinct non-null values of ``col`` per key.

    Keys without any non-null value are absent.
    """
    value = F.col(col) if isinstance(col, str) else col
    return (
        df.select(*keys, value.alias("_value"))
        .where(F.col("_value").isNotNull())
        .distinct()
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(name))
    )

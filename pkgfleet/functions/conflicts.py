"""Conflict pairs: canonical (lower id first) and mirrored forms.

A conflict is an unordered pair of distinct versions listed in either order.
Lookups mirror the canonical pairs so that every conflict check is an
equi-join (an OR in a join condition would plan a nested-loop join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def canonical_pairs(conflict_pair: DataFrame) -> DataFrame:
    """Distinct ``(version_lo, version_hi)`` with ``version_lo < version_hi``."""
    a, b = F.col("version_id_1"), F.col("version_id_2")
    return (
        conflict_pair.where(a.isNotNull() & b.isNotNull() & (a != b))
        .select(F.least(a, b).alias("version_lo"), F.greatest(a, b).alias("version_hi"))
        .distinct()
    )


def partner_pairs(conflict_pair: DataFrame) -> DataFrame:
    """Distinct ``(version_id, partner_id)``: each conflict in both directions."""
    pairs = canonical_pairs(conflict_pair)
    return pairs.select(
        F.col("version_lo").alias("version_id"), F.col("version_hi").alias("partner_id")
    ).unionByName(
        pairs.select(F.col("version_hi").alias("version_id"), F.col("version_lo").alias("partner_id"))
    )


def held_together(pairs: DataFrame, first: DataFrame, second: DataFrame, on: tuple[str, str] = ("version_id", "partner_id")) -> DataFrame:
    """Each of ``pairs`` once for every environment that has both of its sides.

    ``first`` says which environments have the first column of ``on``, ``second``
    which have the other, both beside ``env_id``; their further columns are kept.
    Each pair is looked up from the side that fewer environments have, so a
    conflict with a version installed everywhere costs only the other's installs.
    """
    a, b = on
    first_size, second_size = first.groupBy(a).agg(F.count(F.lit(1)).alias("_first")), second.groupBy(b).agg(F.count(F.lit(1)).alias("_second"))
    sized = pairs.join(first_size, a).join(second_size, b)
    from_first = sized.where("_first <= _second").drop("_first", "_second").join(first, a).join(second, ["env_id", b])
    from_second = sized.where("_first > _second").drop("_first", "_second").join(second, b).join(first, ["env_id", a])
    return from_first.unionByName(from_second)

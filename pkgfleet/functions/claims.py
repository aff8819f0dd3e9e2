"""Exclusive keys handed out in order: who is refused when rows are admitted one at a time.

Items claim keys in ascending item order, and an item is admitted only if none
of its keys belongs to an item admitted before. Refused items hold nothing, so
a later item may get a key that a refused one wanted. Every round settles all
items that are first at each of their keys, and those they shut out; the
smallest open item is always among them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pkgfleet.sources.locations import materialize


def refused_items(claims: DataFrame) -> DataFrame:
    """Distinct ``item`` refused among ``claims(item, key)``; items and keys may be any orderable type."""
    contested = claims.groupBy("key").agg(F.min("item").alias("_lo"), F.max("item").alias("_hi")).where("_lo != _hi")
    left = materialize(claims.join(contested, "key", "left_semi").distinct())
    refused = [left.select("item").limit(0)]
    while not left.isEmpty():
        first = left.groupBy("key").agg(F.min("item").alias("_first"))
        ranked = left.join(first, "key").withColumn("_leads", F.col("item") == F.col("_first"))
        admitted = materialize(ranked.groupBy("item").agg(F.min("_leads").alias("_leads")).where("_leads").select("item"))
        taken = left.join(admitted, "item", "left_semi").select("key").distinct()
        rest = left.join(admitted, "item", "left_anti")
        shut_out = materialize(rest.join(taken, "key", "left_semi").select("item").distinct())
        refused.append(shut_out)
        left = materialize(rest.join(shut_out, "item", "left_anti"))
    return reduce(DataFrame.unionByName, refused)

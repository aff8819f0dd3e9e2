"""Exact duplicates by radix partitioning, most significant bytes first.

All texts start in one group. Each pass splits the groups by the next bytes of
their texts; a group of one text is done, and so is a group whose texts have
ended. The first digit is the length in bytes, which few different texts share. The
stride grows with each pass, so even texts of gigabytes take a handful of
passes. Texts are compared byte by byte throughout, never by a digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pkgfleet.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FIRST_STRIDE, STRIDE_GROWTH = 64, 64


def folded(text: Column) -> Column:
    """``text`` with only A-Z lower-cased."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` plus ``keep_id`` and ``group_size`` (long) and ``kept`` (boolean).

    Of equal texts (A-Z count as a-z, null as empty) the row with the largest id
    stays; rows without an id rank first, and of repeated rows with that id one
    stays. Columns named like the added ones are replaced.
    """
    added = ("keep_id", "group_size", "kept")
    docs = docs.drop(*added)
    # Numbered once, then written: every pass reads the same numbers.
    rows = stored(
        docs.select(F.struct("*").alias("doc"), F.col(id_col).cast("long").alias("id")).withColumn("row", F.monotonically_increasing_id()),
        "radix-rows",
    )
    text = F.coalesce(F.col("doc")[text_col], F.lit(""))
    open_rows = rows.select("row", F.octet_length(text).cast("long").alias("part"), text.alias("text"))
    done, at, stride = [], 0, FIRST_STRIDE
    while True:
        digit = open_rows.select("row", "part", "text", folded(F.substring("text", at + 1, stride)).cast("binary").alias("digit"))
        parts = stored(
            digit.groupBy("part", "digit").agg(F.count(F.lit(1)).alias("size"), F.min("row").alias("next")).where("size > 1"),
            "radix-parts",
        )
        at, stride = at + stride, stride * STRIDE_GROWTH
        # The shared digits grow with the corpus, so they are never broadcast.
        split = stored(digit.join(parts.hint("merge"), ["part", "digit"]).select("row", F.col("next").alias("part"), "text"), "radix-split")
        ended = F.char_length("text") <= at
        done.append(split.where(ended).select("row", "part"))
        open_rows = split.where(~ended)
        if open_rows.isEmpty():
            break
    groups = done[0]
    for more in done[1:]:
        groups = groups.union(more)
    copies = groups.join(rows.select("row", "id"), "row")
    keepers = stored(
        copies.groupBy("part").agg(F.max(F.struct("id", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size")), "radix-keepers"
    )
    found = groups.join(keepers, "part").select("row", "keep", "group_size")
    return rows.join(found, "row", "left").select(
        "doc.*",
        F.when(F.col("keep").isNull(), F.col("id")).otherwise(F.col("keep.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("keep").isNull() | (F.col("keep.row") == F.col("row"))).alias("kept"),
    )

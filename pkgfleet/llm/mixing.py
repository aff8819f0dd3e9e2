"""Mix sources to target weights by splitting exact block quotas down a tree.

Each source's documents fall into blocks by hash, a random permutation that
every run repeats. The target says how many blocks a source gives, whole passes
over it included. A tree then shares these quotas out: at each node the left
half of the output shards draws its part of the blocks without replacement, so
the counts by source follow a multivariate hypergeometric distribution and the
right half gets exactly what is left. Every shard takes its own run of the
permuted blocks and is shuffled by itself.

Only block counts go through the tree. Documents are read twice: once for the
words in each block, once to look up their block's shards.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pkgfleet.llm.storage import stored

#: Blocks of each source; a source's words come within about half a block of its target.
BLOCKS = 1024


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: DataFrame, share: float, most: float) -> DataFrame:
    """``(source, source_size, target)``: ``share`` of all words split by weight, none above ``most`` times its source.

    What a full source can't take goes to the others by weight. That is one water
    level for all: sources fill up in the order of room by weight, and the level is
    the highest at which the first one not full still has room. One row per source.
    """
    given = weights.select(F.col("source").alias("_source"), F.col("weight").cast("double"))
    known = sizes.join(given, F.col("source").eqNullSafe(F.col("_source")), "left").withColumns(
        {"weight": F.coalesce("weight", F.lit(0.0)), "room": F.col("source_size") * F.lit(float(most))}
    )
    everything = Window.partitionBy()
    filled = Window.orderBy((F.col("room") / F.nullif("weight", F.lit(0.0))).asc_nulls_last(), F.col("source").asc_nulls_last())
    full = F.sum("room").over(filled.rowsBetween(Window.unboundedPreceding, -1))
    open_weight = F.sum("weight").over(filled.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    wanted = F.sum("source_size").over(everything) * F.lit(float(share))
    level = F.when(F.col("weight") > 0, (wanted - F.coalesce(full, F.lit(0.0))) / open_weight)
    has_room = F.col("level") * F.col("weight") <= F.col("room")
    return (
        known.withColumn("level", level)
        .withColumn("level", F.max(F.when(has_room, F.col("level"))).over(everything))
        .withColumn("target", F.when(F.col("weight") > 0, F.least("room", F.col("level") * F.col("weight"))).otherwise(0.0))
        .select("source", "source_size", "target")
    )


def _log_factorial(n: Column) -> Column:
    """Stirling's series, four steps up, where it is exact to seven digits."""
    m = n + 4.0
    series = (m + 0.5) * F.log(m) - m + 0.5 * math.log(2 * math.pi) + 1 / (12 * m) - 1 / (360 * m * m * m)
    return series - F.log((n + 1.0) * (n + 2.0) * (n + 3.0) * (n + 4.0))


def _drawn(population: Column, of_kind: Column, draws: Column, chance: Column) -> Column:
    """How many of ``draws`` blocks, drawn without replacement, are of one kind: the hypergeometric quantile of ``chance``."""
    least = F.greatest(F.lit(0).cast("long"), draws + of_kind - population)
    most = F.least(draws, of_kind)

    def ways(n: Column, k: Column) -> Column:
        return _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)

    def step(state: Column, k: Column) -> Column:
        odds = F.exp(ways(of_kind, k) + ways(population - of_kind, draws - k) - ways(population, draws))
        return F.struct((state["sum"] + odds).alias("sum"), F.when(state["sum"] < chance, k).otherwise(state["k"]).alias("k"))

    start = F.struct(F.lit(0.0).alias("sum"), least.alias("k"))
    return F.aggregate(F.sequence(least, most), start, step, lambda state: state["k"])


def _split(nodes: DataFrame, seed: int) -> DataFrame:
    """One level of the tree: ``nodes(first, width, quotas)``, each half with its own quotas."""
    kind = "array<long>"
    half = F.floor(F.col("width") / 2)
    total = F.aggregate("quotas", F.lit(0).cast("long"), lambda a, x: a + x["blocks"])

    def draw(state: Column, x: Column) -> Column:
        chance = (F.pmod(F.xxhash64(x["source"], F.col("first"), F.col("width"), F.lit(seed)), F.lit(1 << 40)) + 0.5) / float(1 << 40)
        taken = _drawn(state["population"], x["blocks"], state["draws"], chance)
        return F.struct(
            (state["population"] - x["blocks"]).alias("population"),
            (state["draws"] - taken).alias("draws"),
            F.concat(state["taken"], F.array(taken)).alias("taken"),
        )

    start = F.struct(
        F.col("total").alias("population"),
        F.floor(F.col("total") * half / F.col("width")).alias("draws"),
        F.array().cast(kind).alias("taken"),
    )
    drawn = nodes.withColumn("total", total).withColumn("left", F.aggregate("quotas", start, draw, lambda state: state["taken"]))

    def child(first: Column, width: Column, blocks) -> Column:
        quotas = F.zip_with("quotas", "left", lambda q, n: F.struct(q["source"].alias("source"), blocks(q, n).alias("blocks")))
        return F.struct(first.cast("int").alias("first"), width.cast("int").alias("width"), quotas.alias("quotas"))

    left = child(F.col("first"), half, lambda q, n: n)
    right = child(F.col("first") + half, F.col("width") - half, lambda q, n: q["blocks"] - n)
    whole = F.struct("first", "width", "quotas")
    return drawn.select(F.inline(F.when(F.col("width") > 1, F.array(left, right)).otherwise(F.array(whole))))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.5,
    most: float = 2.0,
    shards: int = 16,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 0,
) -> DataFrame:
    """``docs`` plus ``size``, ``source_size`` (long), ``target`` (double) and ``shards`` (array of int).

    ``shards`` names the output shard of each copy that the mix takes of a document:
    none, or up to ``most`` rounded up. Sizes are words; ``weights(source, weight)``
    shares out ``share`` times all words, and no source gives more than ``most`` times
    its own. Sources without a weight give nothing; null is a source like any other.
    Texts without words have size 0 and travel with their block. Columns named like
    the added ones are replaced. Runs with one ``seed`` agree.
    """
    docs = docs.drop("size", "source_size", "target", "shards")
    sized = docs.withColumns(
        {"size": word_count(F.col(text_col)), "_block": F.pmod(F.xxhash64(id_col, text_col, F.lit(seed)), F.lit(BLOCKS)).cast("int")}
    )
    blocks = stored(
        sized.groupBy(F.col(source_col).alias("source"), F.col("_block").alias("block")).agg(F.sum("size").alias("words")), "mix-blocks"
    )
    sizes = blocks.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = stored(source_targets(sizes, weights, share, most), "mix-targets")

    # Whole passes one after the other; a block is taken if its middle lies before the target.
    before = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    known = blocks.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0))).join(
        targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))
    )
    copies = known.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(math.ceil(most) - 1)))).where(
        "target > 0 and turn * source_size + before + words / 2 <= target"
    )
    in_order = Window.partitionBy("source").orderBy("turn", "block")
    taken = stored(copies.select("source", "block", (F.row_number().over(in_order) - 1).cast("long").alias("place")), "mix-copies")

    quotas = taken.groupBy("source").agg(F.count(F.lit(1)).alias("blocks"))
    nodes = quotas.agg(F.sort_array(F.collect_list(F.struct("source", "blocks"))).alias("quotas")).select(
        F.lit(0).alias("first"), F.lit(shards).alias("width"), "quotas"
    )
    for _ in range(math.ceil(math.log2(shards))):
        nodes = _split(nodes, seed)
    shares = nodes.select(F.col("first").alias("shard"), F.inline("quotas"))
    end = F.sum("blocks").over(Window.partitionBy("source").orderBy("shard"))
    places = (
        shares.withColumn("end", end)
        .where("blocks > 0")
        .select(F.col("source").alias("_source"), "shard", F.explode(F.expr("sequence(end - blocks, end - 1)")).alias("_place"))
    )
    homes = (
        taken.join(places, F.col("source").eqNullSafe(F.col("_source")) & (F.col("place") == F.col("_place")))
        .groupBy(F.col("source").alias("_home"), F.col("block").alias("_block"))
        .agg(F.sort_array(F.collect_list("shard")).alias("shards"))
    )
    planned = stored(
        known.drop("_source")
        .join(homes, F.col("source").eqNullSafe(F.col("_home")) & (F.col("block") == F.col("_block")), "left")
        .select(
            F.col("source").alias("_source"),
            F.col("block").alias("_at"),
            "source_size",
            "target",
            F.coalesce("shards", F.array().cast("array<int>")).alias("shards"),
        ),
        "mix-plan",
    )
    matched = sized[source_col].eqNullSafe(planned["_source"]) & (sized["_block"] == planned["_at"])
    return sized.join(planned, matched).drop("_source", "_at", "_block")


def mixed(plan: DataFrame, id_col: str = "doc_id", seed: int = 0) -> DataFrame:
    """The mixed corpus: one row for each copy taken, with its ``shard``, in shuffled order within each shard."""
    rows = plan.withColumn("shard", F.explode("shards")).drop("shards")
    return rows.repartition("shard").sortWithinPartitions("shard", F.xxhash64(id_col, "shard", F.lit(seed)))

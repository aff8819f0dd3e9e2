"""Judge URLs by rules for hosts and paths, then by what is known of their host.

Hosts without many labelled pages borrow from their neighbourhood. Page
outcomes are counted for each host, registered domain and suffix. From the top
down, each level gets a beta prior from the posterior above it, as strong as the
spread between its members suggests (empirical Bayes), so a host with few
outcomes stays close to its domain and one with many speaks for itself. A page
is blocked when even the upper bound of its host's posterior is below the limit.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pkgfleet.llm.storage import stored
from pkgfleet.llm.urls import host, path

#: Suffixes of two labels under which domains are registered.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.jp", "co.nz", "co.za", "com.br", "com.cn", "com.mx", "co.in")
LEVELS = ("suffix", "domain", "host")
#: Bounds for a prior's strength, in pages.
WEAKEST, STRONGEST = 1.0, 1000.0


def with_domain(df: DataFrame, long_suffixes: Sequence[str] = LONG_SUFFIXES) -> DataFrame:
    """Add ``suffix`` and ``domain`` (registered domain) for the column ``host``."""
    name = F.regexp_replace("host", r":[0-9]*$", "")
    long = F.substring_index(name, ".", -2).isin(*long_suffixes)
    address = name.rlike(r"^[0-9.]+$|^\[")
    suffix = F.when(address, name).when(long, F.substring_index(name, ".", -2)).otherwise(F.substring_index(name, ".", -1))
    domain = F.when(address, name).when(long, F.substring_index(name, ".", -3)).otherwise(F.substring_index(name, ".", -2))
    return df.withColumns({"suffix": suffix, "domain": domain})


def _posteriors(counts: DataFrame, level: str, above: DataFrame, parent: str | None) -> DataFrame:
    """``counts(level, parent, good, pages)`` with the mean and the weight (in pages) of each member's posterior."""
    joined = counts.join(above, parent) if parent else counts.withColumn("prior", above.scalar())
    # Moments: how far members lie from their prior beyond what chance explains.
    share = F.col("good") / F.col("pages")
    chance = F.col("prior") * (1 - F.col("prior"))
    spread = joined.where("pages > 1").agg(
        F.sum(F.col("pages") * (share - F.col("prior")) ** 2).alias("seen"),
        F.sum(chance).alias("by_chance"),
        F.sum((F.col("pages") - 1) * chance).alias("room"),
    )
    # The share of the variance that lies between members gives the strength of their prior.
    between = (F.col("seen") - F.col("by_chance")) / F.nullif("room", F.lit(0.0))
    strength = F.when(between > 0, F.least(F.greatest(1 / between - 1, F.lit(WEAKEST)), F.lit(STRONGEST))).otherwise(STRONGEST)
    fitted = joined.withColumn("strength", spread.select(strength.alias("strength")).scalar())
    weight = F.col("pages") + F.col("strength")
    return fitted.select(level, ((F.col("good") + F.col("prior") * F.col("strength")) / weight).alias("mean"), weight.alias("weight"))


def host_reputations(hosts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``(host, mean, weight)`` for each of ``hosts(host)``: the beta posterior of its share of good pages.

    ``outcomes(host, good)`` has a row for each labelled page; null labels are
    ignored. A host without outcomes has its domain's posterior, its suffix's or
    that of all pages, whichever is known first; without any, one half.
    """
    labelled = with_domain(outcomes.where("good is not null and host is not null"))
    by_host = stored(
        labelled.groupBy("host", "domain", "suffix").agg(F.sum(F.col("good").cast("double")).alias("good"), F.count(F.lit(1)).alias("pages")),
        "host-outcomes",
    )
    total = by_host.agg(((F.coalesce(F.sum("good"), F.lit(0.0)) + 1) / (F.coalesce(F.sum("pages"), F.lit(0)) + 2)).alias("prior"))
    found, above, parent = {}, total, None
    for level in LEVELS:
        keys = [level] if parent is None else [level, parent]
        counts = by_host.groupBy(*keys).agg(F.sum("good").alias("good"), F.sum("pages").alias("pages"))
        found[level] = stored(_posteriors(counts, level, above, parent), f"{level}-posteriors")
        above, parent = found[level].select(level, F.col("mean").alias("prior")), level

    known = with_domain(hosts)
    for level in LEVELS:
        known = known.join(found[level].select(level, F.struct("mean", "weight").alias(f"by_{level}")), level, "left")
    best = F.coalesce(*(f"by_{level}" for level in reversed(LEVELS)))
    return known.select("host", F.coalesce(best["mean"], total.scalar()).alias("mean"), F.coalesce(best["weight"], F.lit(2.0)).alias("weight"))


def matching_rule(hosts: Column, paths: Column, rules: Mapping[str, str]) -> Column:
    """The longest of ``rules`` that fits: its host is the page's or a parent of it, and the path begins with its path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, rest = rule.partition("/")
        fits = ((hosts == name) | hosts.endswith(f".{name}")) & paths.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def judge_urls(
    pages: DataFrame, outcomes: DataFrame, rules: Mapping[str, str], url_col: str = "url", limit: float = 0.5, deviations: float = 2.0
) -> DataFrame:
    """``pages`` plus ``host``, ``path``, ``rule``, ``verdict``, ``good_share`` and ``good_bound``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``; the longest that fits
    decides. Otherwise a page is blocked if its host's share of good pages lies below
    ``limit``, even ``deviations`` standard deviations above the estimate
    (``good_bound``). ``outcomes(url, good)`` are labelled pages. A null URL, or one
    without ``://``, has an empty host and path, fits no rule and shares the verdict of
    all such URLs. Columns named like the added ones are replaced.
    """
    added = ("host", "path", "rule", "verdict", "good_share", "good_bound")
    url = F.col(url_col)
    parts = pages.drop(*added).withColumns({"host": host(url), "path": path(url)})
    known = outcomes.select(host(F.col("url")).alias("host"), "good")
    reputation = host_reputations(parts.select("host").distinct(), known)
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    # Written first, so that Spark knows its size and can split a host that many pages share.
    scores = stored(
        reputation.select("host", F.col("mean").alias("good_share"), F.least(F.lit(1.0), F.col("mean") + deviations * deviation).alias("good_bound")),
        "host-scores",
    )
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    by_rule = F.lit(None).cast("string")
    for name, verdict in rules.items():
        by_rule = F.when(F.col("rule") == name, F.lit(verdict)).otherwise(by_rule)
    verdict = F.coalesce(by_rule, F.when(F.col("good_bound") < limit, "block").otherwise("allow"))
    judged = parts.join(scores, "host", "left").withColumn("rule", rule).withColumn("verdict", verdict)
    return judged.select(*parts.drop("host", "path").columns, *added)

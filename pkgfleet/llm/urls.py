"""Parts of URLs as Spark columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def after_scheme(url: Column) -> Column:
    """What follows the first ``://``; empty without one."""
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def host(url: Column) -> Column:
    """The host with A-Z lower-cased (with a port or user, if given); empty for null or without ``://``."""
    return F.translate(F.regexp_extract(after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER)


def path(url: Column) -> Column:
    """From the host's end up to ``?``, ``#`` or the end."""
    return F.regexp_extract(after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def reversed_host_key(url: Column) -> Column:
    """``com,example,www)/path?query``: sorts the pages of a domain and its subdomains together."""
    rest = F.regexp_extract(after_scheme(url), r"(?s)^[^/?#]*(.*)$", 1)
    return F.concat(F.concat_ws(",", F.reverse(F.split(host(url), r"\."))), F.lit(")"), rest)

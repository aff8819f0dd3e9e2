"""Text comparison that ignores case and accents, and display labels.

Names, descriptions and version numbers compare after Unicode case folding
and removal of combining marks; white space and punctuation still count.
Spark has no Unicode normalization function, so the fold key is computed by
one vectorized (Arrow-batched) pandas UDF. ASCII values, the vast majority,
take a pandas fast path; only the rest are folded character by character.
The key is computed once per row, before any grouping, join or sort, so the
heavy work stays in Spark's own operators.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def fold(text: str | None) -> str | None:
    """Case-fold ``text`` and drop combining marks (the comparison key)."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text.casefold())
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


@F.pandas_udf(StringType())
def _fold_udf(values: pd.Series) -> pd.Series:
    out = values.str.lower()
    wide = ~values.map(lambda v: v is None or v.isascii())
    if wide.any():
        out[wide] = values[wide].map(fold)
    return out


def fold_text(col: Column | str) -> Column:
    """Comparison key of a text column: equal keys mean equal text ignoring case and accents."""
    return _fold_udf(F.col(col) if isinstance(col, str) else col)


def like_regex(keyword: str) -> str:
    """Java regex for an unescaped LIKE keyword wrapped in ``%``.

    ``%`` matches any run of characters and ``_`` exactly one; every other
    character is literal. The regex is searched (not anchored), which gives
    the wrapping wildcards.
    """
    parts: list[str] = ["(?s)"]
    literal: list[str] = []

    def flush() -> None:
        if literal:
            text = "".join(literal).replace("\\E", "\\E\\\\E\\Q")
            parts.append("\\Q" + text + "\\E")
            literal.clear()

    for ch in keyword:
        if ch == "%":
            flush()
            parts.append(".*")
        elif ch == "_":
            flush()
            parts.append(".")
        else:
            literal.append(ch)
    flush()
    return "".join(parts)


def strip_ws(col: Column | str) -> Column:
    """Remove surrounding white space (any Unicode white space)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def normalized_op(col: Column | str = "op") -> Column:
    """Operation name trimmed and upper-cased."""
    return F.upper(strip_ws(col))


def id_text(*cols: str) -> Column:
    """Key ids in decimal joined by ','; a null id is written 'null'."""
    return F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in cols])

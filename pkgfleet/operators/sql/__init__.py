"""Reference SQL (DuckDB dialect) stating what a query returns, one file per query.

Each file reads the catalog tables registered as views under their own names
and returns the same rows as the Spark query of the same name; the tests
compare the two. Parameters are the queries' defaults.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The reference SQL text of one query."""
    return (_HERE / f"{name}.sql").read_text()

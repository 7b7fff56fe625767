"""Reference SQL (DuckDB dialect) stating what some queries return.

Each file is named for the query whose result it computes, over the landing
tables registered as views under their own names. The test suite compares
the Spark queries with these statements.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name to reference SQL text."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))

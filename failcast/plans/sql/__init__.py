"""Reference SQL (DuckDB dialect) stating what each query returns.

One ``<query>.sql`` file per query, over views named after the tables.  The
test suite runs these in DuckDB and compares them with the Spark results; they
are specifications, not part of any Spark plan.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name to its reference SQL text."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return out

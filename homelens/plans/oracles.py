"""Reference SQL (DuckDB dialect) for queries whose result SQL can state exactly.

Each ``sql/<query>.sql`` file runs over the source tables registered as views under their
names and returns what the query of the same name returns. Tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """``{query name: SQL text}`` for every reference SQL file shipped with the library."""
    folder = resources.files("homelens.plans") / "sql"
    out = {}
    for entry in folder.iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))

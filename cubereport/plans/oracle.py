"""Reference SQL (DuckDB dialect) for queries with an exact answer.

Each ``sql/<query>.sql`` file states, branch by branch and independently of
the rule table, what the query of that name returns over views named after the
export tables. The tests compare each query with its statement.
"""

from __future__ import annotations

from importlib import resources


def statements() -> dict[str, str]:
    """Query name -> SQL text, for every statement shipped with the package."""
    folder = resources.files("cubereport.plans") / "sql"
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out

"""Expected-result SQL for queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file computes the query's result over the extract
tables registered as views under their table names (DuckDB dialect).  The
tests run both and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL text, for every SQL file shipped beside the plans."""
    folder = resources.files("kassaflow.plans") / "sql"
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }

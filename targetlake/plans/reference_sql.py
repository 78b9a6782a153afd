"""Reference SQL for the queries whose result SQL can state exactly.

Each ``sql/<query>.sql`` file computes, over the landing tables registered as
views under their own names, what the Spark query of the same name returns.
The test suite runs them on an independent engine (DuckDB) and compares.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    folder = resources.files("targetlake.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of one query."""
    return resources.files("targetlake.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")

"""Reference SQL of the queries whose result plain SQL can state.

Each ``<name>.sql`` file is a DuckDB query over the tables registered as views
under their own names; the tests compare each job's result with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return (resources.files(__package__) / f"{name}.sql").read_text()


def reference_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))

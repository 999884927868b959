"""Reference SQL of the queries whose result plain SQL can state, one `.sql` file per query.

The files are written for DuckDB over the tables registered as views under their names, and
serve as independent statements of what each query returns, for tests.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of a query, by query name."""
    return resources.files("cohortkb.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_names() -> list[str]:
    """Names of all queries that have reference SQL."""
    folder = resources.files("cohortkb.plans").joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))

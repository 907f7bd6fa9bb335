"""Reference SQL (DuckDB dialect) stating what several named queries return.

Each ``sql/<name>.sql`` file computes the query of the same name over the
tables registered as views under their own names. The test suite runs them
in DuckDB and compares the rows with the Spark results.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    folder = resources.files("adlens.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference SQL of one named query."""
    return (resources.files("adlens.plans") / "sql" / f"{name}.sql").read_text(encoding="utf-8")

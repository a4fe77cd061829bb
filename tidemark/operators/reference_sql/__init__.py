"""Reference SQL of the queries, for DuckDB over the input tables registered as views.

Each ``<query>.sql`` states what the query returns in plain SQL, so the Spark
jobs can be checked against an independent engine. Files that add common
table expressions start with a comma and extend the shared definitions of
``commit_history.sql``.
"""

from __future__ import annotations

from importlib import resources

SHARED = "commit_history"


def available() -> list[str]:
    names = [p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n != SHARED)


def reference_sql(name: str) -> str:
    """Complete DuckDB statement for query ``name``."""
    body = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    shared = resources.files(__package__).joinpath(f"{SHARED}.sql").read_text()
    stripped = body.lstrip()
    joiner = "\n" if stripped.startswith(",") else "\n"
    return shared.rstrip() + joiner + stripped

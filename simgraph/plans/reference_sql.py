"""Reference SQL for queries whose result plain SQL can state.

Each ``sql/<name>.sql`` file states what the job of the same name returns, written for
DuckDB over the input tables registered as views under their own names.  The tests
run both and compare; the SQL is a statement of the result, not an execution path.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text for job ``name``."""
    return (resources.files("simgraph.plans") / "sql" / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = resources.files("simgraph.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))

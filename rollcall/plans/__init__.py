"""Composite jobs built from the operators.

Beside the jobs lie ``<query>.sql`` files: for each job whose result plain
SQL can state, the same result written as a direct, unoptimised query (the
plain m x n join) over views named after the tables.
The tests compare every job with its SQL.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def job_sql(name: str) -> str:
    """The SQL text stating what the job ``name`` returns."""
    return (_HERE / f"{name}.sql").read_text()


def job_sql_names() -> list[str]:
    """Names of all jobs that have an SQL file."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))

"""DataFrame operators: plain functions from DataFrames to a DataFrame.

``sql/`` holds, for many jobs, the same result written as plain SQL over
the raw tables (registered as views under their names). The SQL states
what a job returns without any of the distribution work; tests run both
and compare them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def sql_statement(name: str) -> str:
    """The plain-SQL statement of job ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def sql_statement_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))

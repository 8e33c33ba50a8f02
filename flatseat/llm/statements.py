"""Brute-force DuckDB reference queries that define the expected output of corpus jobs."""

from collections.abc import Callable
from importlib.resources import files


def equivalent_sql(job: Callable) -> str | None:
    """Return the job's query from `sql/NAME.sql`, if any. It reads views named after the tables."""
    sql_file = files(__package__) / "sql" / f"{job.__name__}.sql"
    return sql_file.read_text("utf-8") if sql_file.is_file() else None

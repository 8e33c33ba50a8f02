"""Discover the library's jobs and load their equivalent SQL queries.

A *job* is a public function whose only required parameters are `(spark, data_dir)` and which
returns a DataFrame. If its result can be expressed exactly in SQL, `sql/NAME.sql` next to its module
holds the DuckDB query. That query uses only plain unnesting, joins and grouping, so it shares no
logic with the job, and the tests compare the two results.
"""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_JOB_PACKAGES = (
    "flatseat.plans",
    "flatseat.loads",
    "flatseat.streaming",
    "flatseat.models",
)
_MESSAGE_SOURCE = re.compile(r"^-- messages: (\w+)$", re.MULTILINE)


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by function name."""
    jobs = {}
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, member in vars(module).items():
                if _is_job(member) and member.__module__ == module_info.name:
                    jobs[name] = member
    return jobs


def get_equivalent_sql(job: Job, standard_columns: bool = False) -> str | None:
    """Return a job's equivalent DuckDB query, if it has one, over views named after the tables.

    A job's SQL file may use the views in `flatseat/sql`. Its `-- messages: VIEW` directive selects
    the messages those views read; the default is the whole archive.

    SQL cannot express data-dependent column names. For jobs with a dynamic schema,
    `standard_columns` selects a query limited to the standard attribute keys and seat types.
    """
    name = job.__name__ + "_standard_columns" * standard_columns
    sql_file = files(job.__module__.rpartition(".")[0]) / "sql" / f"{name}.sql"
    if not sql_file.is_file():
        return None
    query = sql_file.read_text("utf-8")
    source_view = match[1] if (match := _MESSAGE_SOURCE.search(query)) else "archived"
    deliveries_sql, parts_sql = (
        (files("flatseat") / "sql" / filename).read_text("utf-8").strip()
        for filename in ("deliveries.sql", "message_parts.sql")
    )
    return f"WITH\n{deliveries_sql},\nmsg AS (FROM {source_view}),\n{parts_sql}\nSELECT * FROM (\n{query})"


def _is_job(obj: object) -> bool:
    if not inspect.isfunction(obj) or obj.__name__.startswith("_"):
        return False
    signature = inspect.signature(obj)
    required_params = [
        p.name for p in signature.parameters.values() if p.default is p.empty
    ]
    return (
        required_params == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )

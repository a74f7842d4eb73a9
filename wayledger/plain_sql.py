"""Access to the reference SQL query for each job.

Each package keeps these queries in its `sql` directory, written in DuckDB's dialect against views
named after the sources. They define a job's expected output without regard for scalability, and the
tests compare the jobs against them.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path


def _get_sql_path(job: Callable) -> Path:
    return Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"


def has_sql(job: Callable) -> bool:
    """Return whether the job has a reference SQL query."""
    return _get_sql_path(job).is_file()


def read_job_sql(job: Callable) -> str:
    """Return the job's reference SQL query, which assumes default parameters."""
    return _get_sql_path(job).read_text(encoding="utf-8")

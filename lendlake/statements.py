"""Reference SQL queries that define each job's expected output.

Each package's `sql` directory holds one DuckDB query per job, over views named after the tables.
The queries favor clarity over speed, and the tests compare job output against them.
A `{{package/name}}` placeholder expands to another statement as a subquery.
"""

import re
from collections.abc import Callable
from importlib.resources import files

_SUBQUERY = re.compile(r"\{\{(\w+/\w+)\}\}")


def load_statement(name: str) -> str:
    """Load the SQL statement `package/name`, recursively expanding subquery placeholders."""
    package, stem = name.split("/")
    sql = (
        files("lendlake")
        .joinpath(package, "sql", f"{stem}.sql")
        .read_text(encoding="utf-8")
    )
    return _SUBQUERY.sub(lambda match: f"(\n{load_statement(match[1])})", sql)


def get_job_statement(job: Callable) -> str | None:
    """Return a job's reference SQL, or None if its result has no exact SQL equivalent."""
    package = job.__module__.split(".")[1]
    exists = files("lendlake").joinpath(package, "sql", f"{job.__name__}.sql").is_file()
    return load_statement(f"{package}/{job.__name__}") if exists else None

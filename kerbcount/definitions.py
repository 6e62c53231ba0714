"""Reference SQL definitions of job results, in the DuckDB dialect.

Each job with an exact result has a `<job name>.sql` file next to its code. The SQL prioritizes
clarity and correctness over performance, and the tests validate each job against it.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}

# CTEs shared across definitions. Each may reference the input tables and any earlier CTE.
_SHARED_CTES = (
    "history_fields",
    "report_lines",
    "feed_fields",
    "feed_readings",
    "manual_fields",
    "station_counts",
    "station_hours",
)


def list_defined_jobs() -> list[str]:
    """Return the names of the jobs that have a SQL definition."""
    return sorted(set(_SQL_FILES) - set(_SHARED_CTES))


def definition(job_name: str) -> str:
    """Return a self-contained query that computes the job's result from the input tables."""
    return with_shared_ctes(_read_sql(job_name))


def with_shared_ctes(sql: str) -> str:
    """Prepend the shared CTEs that a statement depends on."""
    statement = f"SELECT * FROM (\n{sql})"
    ctes: list[str] = []
    for name in reversed(_SHARED_CTES):
        if re.search(rf"\b{name}\b", "\n".join([*ctes, statement])):
            ctes.insert(0, f"{name} AS (\n{_read_sql(name)})")
    return f"WITH {', '.join(ctes)}\n{statement}" if ctes else statement


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")

"""Reference SQL statements for cross-checking job results in DuckDB.

``sql/<job>.sql`` references the tables by name. A ``-- with: a, b`` directive on the first line
prepends the common table expressions (CTEs) in ``sql/parts/a.sql`` and ``sql/parts/b.sql``.
"""

from __future__ import annotations

from importlib.resources import files

_SQL_FOLDER = files("orderloom.plans") / "sql"
_INCLUDE_PREFIX = "-- with: "


def list_statement_names() -> list[str]:
    """Return the sorted names of the jobs that have a SQL statement."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_FOLDER.iterdir()
        if file.is_file()
    )


def load_statement(job_name: str) -> str:
    """Load a job's SQL statement with its includes expanded."""
    return expand_includes(
        (_SQL_FOLDER / f"{job_name}.sql").read_text(encoding="utf-8")
    )


def expand_includes(query: str) -> str:
    """Prepend the CTEs listed in the include directive on the query's first line, if present."""
    first_line, _, body = query.partition("\n")
    if not first_line.startswith(_INCLUDE_PREFIX):
        return query
    names = first_line.removeprefix(_INCLUDE_PREFIX).split(", ")
    parts = [
        (_SQL_FOLDER / "parts" / f"{name}.sql").read_text(encoding="utf-8")
        for name in names
    ]
    cte_sql = ",\n".join(part.rstrip() for part in parts)
    return f"WITH\n{cte_sql}\nSELECT * FROM (\n{body})"

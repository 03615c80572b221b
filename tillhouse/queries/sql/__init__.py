"""Reference DuckDB SQL for the exact (non-approximate) queries, used by the tests.

The statements favour readability over performance. They expect the raw tables as views with the
same names and return timezone-naive UTC timestamps. `${name}` includes the statement in
`name.sql`, and `${name old=new}` includes it with references to `old` replaced by `new`.
"""

from __future__ import annotations

import re
from importlib import resources

_SQL_DIR = resources.files(__name__)
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)([\s\w=]*)\}")


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL file."""
    return sorted(
        f.name.removesuffix(".sql")
        for f in _SQL_DIR.iterdir()
        if f.name.endswith(".sql")
    )


def duckdb_sql(name: str, **overrides: str) -> str:
    """Return the SQL for a query or shared fragment, with all includes expanded."""

    def expand_include(match: re.Match[str]) -> str:
        fragment, args = match.groups()
        if fragment in overrides:
            return f"(\n{duckdb_sql(overrides[fragment])})"
        return f"(\n{duckdb_sql(fragment, **overrides, **dict(arg.split('=') for arg in args.split()))})"

    sql_file = _SQL_DIR / f"{name}.sql"
    if not sql_file.is_file():
        sql_file = _SQL_DIR / "parts" / f"{name}.sql"
    return _INCLUDE_PATTERN.sub(expand_include, sql_file.read_text("utf-8"))

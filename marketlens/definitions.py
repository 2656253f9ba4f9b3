"""Reference implementations of the queries in plain DuckDB SQL.

The statements live in `sql/` next to the code they describe. They are written for clarity rather than scale, and the
tests compare the Spark jobs against them. A statement references input tables by name and other statements by file
name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return the statement's transitive dependencies in topological order, followed by its own name."""
    tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_sql_statements()[name])
    dependencies = [
        dep
        for table in tables
        if table in _load_sql_statements()
        for dep in _resolve_dependencies(table)
    ]
    return list(dict.fromkeys([*dependencies, name]))


def has_sql_definition(name: str) -> bool:
    """Return whether the query has a SQL definition. Estimates and models cannot be expressed in SQL."""
    return name in _load_sql_statements()


def build_sql_definition(name: str) -> str:
    """Build a self-contained SQL statement for the query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_statements()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"

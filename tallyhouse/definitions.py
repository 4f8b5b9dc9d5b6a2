"""Reference implementations of the jobs in plain SQL that runs without Spark.

Each package's `sql` folder has one DuckDB query per file. Queries reference raw tables, such as
raw_orders, and other queries by file name. The tests validate job output against these queries.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_queries() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def _resolve_dependencies(name: str) -> list[str]:
    """Return a query's transitive dependencies in topological order, then the query itself."""
    upstream_queries = [
        table
        for table in _TABLE_NAME.findall(_load_queries()[name])
        if table in _load_queries()
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    dependency
                    for table in upstream_queries
                    for dependency in _resolve_dependencies(table)
                ),
                name,
            ]
        )
    )


def has_definition(name: str) -> bool:
    return name in _load_queries()


def sql_definition(name: str) -> str:
    """Return the named query as one statement over the raw tables, with dependencies as CTEs."""
    ctes = ",\n".join(
        f"{dependency} AS (\n{_load_queries()[dependency]})"
        for dependency in _resolve_dependencies(name)[:-1]
    )
    query = _load_queries()[name]
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query

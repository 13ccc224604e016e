"""Independent DuckDB SQL reference implementations that tests compare query results against.

``<query>.sql`` references input tables by name, and can reference another file's result by its
file name. Files in ``shared/`` are reusable CTEs that are not tied to a single query.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a SQL file."""
    return sorted(file.stem for file in _SQL_DIR.glob("*.sql"))


def load_query_sql(name: str) -> str:
    """Return a query's SQL as a self-contained statement, with its dependencies as CTEs."""
    sql_by_name = {
        file.stem: file.read_text(encoding="utf-8") for file in _SQL_DIR.rglob("*.sql")
    }
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        dependencies[current] = sorted(
            sql_by_name.keys()
            & re.findall(r"(?:FROM|JOIN) (\w+)", sql_by_name[current])
        )
        pending += dependencies[current]
    ctes = (
        f"{cte_name} AS (\n{sql_by_name[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

"""DuckDB SQL reference implementations of the queries, used by tests to cross-check results.

``sql/<query>.sql`` contains one statement over views named after the input tables. It may reference
other statements by file name, including the shared ones in ``sql/shared``.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL implementation."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def build_statement(query_name: str) -> str:
    """Build a query's SQL statement, including its transitive dependencies as CTEs."""
    deps, pending = {}, [query_name]
    while pending:
        name = pending.pop()
        deps[name] = sorted(
            _load_sql_files().keys()
            & re.findall(r"(?:FROM|JOIN) (\w+)", _load_sql_files()[name])
        )
        pending += [dep for dep in deps[name] if dep not in deps]
    ctes = (
        f"{name} AS (\n{_load_sql_files()[name]})"
        for name in TopologicalSorter(deps).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {query_name}"


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8") for path in _SQL_DIR.rglob("*.sql")
    }

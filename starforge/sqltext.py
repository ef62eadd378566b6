"""DuckDB reference queries that job outputs are tested against.

Each package keeps its queries in a `sql` folder, one file per result. They express the logic as directly as
possible, even if that takes full joins or global windows. A query references other results by file name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8").strip()
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def has_sql(name: str) -> bool:
    return name in _load_statements()


def sql_for(name: str) -> str:
    """Return the named query with its dependencies inlined, so that it reads only the extracts."""
    return with_dependency_ctes(_load_statements()[name])


def with_dependency_ctes(statement: str) -> str:
    """Prepend the queries that a statement depends on as common table expressions."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if has_sql(name) and name not in ctes:
                collect_dependencies(_load_statements()[name])
                ctes[name] = f"{name} AS (\n{_load_statements()[name]}\n)"

    collect_dependencies(statement)
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{statement}\n)"

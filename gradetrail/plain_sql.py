"""Reference DuckDB SQL for cross-checking the jobs' results, sharing no code with the jobs.

Each `.sql` file in this package is a single SELECT over the raw tables and other query files, which
it references as tables. The queries favour obvious correctness on small data over scalability.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_queries() -> dict[str, str]:
    paths = Path(__file__).parent.rglob("*.sql")
    return {
        path.stem: re.sub(r"(?m)^\s*--.*\n", "", path.read_text("utf-8"))
        for path in paths
    }


def _resolve_dependencies(name: str) -> dict[str, str]:
    query, dependencies = _load_queries()[name], {}
    for token in dict.fromkeys(re.findall(r"\w+", query)):
        if token != name and token in _load_queries():
            dependencies |= _resolve_dependencies(token)
    return dependencies | {name: query}


def has_query(name: str) -> bool:
    """Return whether a query file with this name exists."""
    return name in _load_queries()


def build_statement(name: str) -> str:
    """Build the named query with its dependencies as CTEs, so it needs only the raw table views."""
    ctes = (
        f"{cte_name} AS MATERIALIZED (\n{query})"
        for cte_name, query in _resolve_dependencies(name).items()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

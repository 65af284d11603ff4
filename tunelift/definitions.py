"""Load the reference SQL definitions (DuckDB dialect) stored alongside the jobs.

Each file specifies a job's expected result without regard to scalability, and the tests compare the
job's output against it. A file declares its dependencies in a ``-- uses: one, other`` line.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> dict[str, list[str]]:
    uses_match = re.search(r"^-- uses: (.+)$", _load_sql_files()[name], re.MULTILINE)
    direct_deps = uses_match[1].split(", ") if uses_match else []
    return {name: direct_deps} | {
        node: deps
        for dep in direct_deps
        for node, deps in _resolve_dependencies(dep).items()
    }


def list_definition_names() -> set[str]:
    """Return the names of all SQL definitions."""
    return set(_load_sql_files())


def build_definition_sql(name: str) -> str:
    """Build a single query over the input tables for the named definition, with its dependencies as CTEs."""
    ctes = (
        f"{node} AS MATERIALIZED (\n{_load_sql_files()[node]})"
        for node in TopologicalSorter(_resolve_dependencies(name)).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

"""Reference SQL definitions of the datasets, in the DuckDB dialect.

Each ``sql/<name>.sql`` file defines the expected output of the Spark job with that name, and is
written for clarity rather than scale. Tests compare the jobs against these definitions. Each file
declares its dependencies in ``-- uses:`` lines.
"""

from __future__ import annotations

from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_USES_PREFIX = "-- uses:"


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _parse_dependencies(statement: str) -> list[str]:
    lines = [
        line.removeprefix(_USES_PREFIX)
        for line in statement.splitlines()
        if line.startswith(_USES_PREFIX)
    ]
    return [name.strip() for line in lines for name in line.split(",")]


def has_definition(name: str) -> bool:
    """Return whether the named job has a reference SQL definition."""
    return name in _load_statements()


def inline_dependencies(statement: str) -> str:
    """Prepend a statement's transitive dependencies as CTEs, so it reads only raw tables."""
    dependencies: dict[str, list[str]] = {}
    pending = _parse_dependencies(statement)
    while pending:
        name = pending.pop()
        if name not in dependencies:
            dependencies[name] = _parse_dependencies(_load_statements()[name])
            pending.extend(dependencies[name])
    if not dependencies:
        return statement
    order = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(f"{name} AS (\n{_load_statements()[name]})" for name in order)
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def build_dataset_sql(name: str) -> str:
    """Build a single SQL query that computes the named dataset from the raw tables."""
    return inline_dependencies(_load_statements()[name])

"""Reference SQL definitions of the report and job outputs.

Each ``sql`` folder in this package holds one DuckDB query per result, written for clarity rather
than scale. The tests compare the Spark output against these queries. A query declares dependencies
on other definitions in a ``-- uses:`` line, and otherwise reads the landing tables by name.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_definitions() -> set[str]:
    """Return the names of all definitions."""
    return set(_load_queries())


def build_definition_sql(name: str) -> str:
    """Build a self-contained SQL statement for the named definition."""
    return expand(_load_queries()[name])


def expand(query: str) -> str:
    """Make ``query`` self-contained by prepending its dependencies as CTEs."""
    ctes = [
        f"{name} AS (\n{_load_queries()[name]})"
        for name in _resolve_dependencies(query)
    ]
    if not ctes:
        return query
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{query})"


def _resolve_dependencies(query: str) -> list[str]:
    """Return the transitive dependencies of ``query`` in topological order."""
    dependencies = []
    for line in _USES_PATTERN.findall(query):
        for name in line.split(", "):
            dependencies += [*_resolve_dependencies(_load_queries()[name]), name]
    return list(dict.fromkeys(dependencies))


@cache
def _load_queries() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}

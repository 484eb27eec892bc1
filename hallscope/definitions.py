"""Reference SQL definitions of the jobs' outputs.

A ``<job>.sql`` file next to a job's module defines its result for the default arguments in DuckDB
SQL, written for clarity rather than performance. The files document the jobs, and the tests check
job output against them. A leading ``-- uses: a, b`` line declares the other definitions that a
file reads as tables.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of a definition in topological order."""
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_sql_statements()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            dep
            for direct_dep in direct_deps
            for dep in [*_resolve_dependencies(direct_dep), direct_dep]
        )
    )


def has_sql_definition(name: str) -> bool:
    """Return whether the job has a SQL definition. ML, approximate, iterative and id-generating jobs do not."""
    return name in _load_sql_statements()


def build_sql_definition(name: str) -> str:
    """Build a self-contained query over the input tables, with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_load_sql_statements()[dep]})"
        for dep in _resolve_dependencies(name)
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_load_sql_statements()[name]})"
        if ctes
        else _load_sql_statements()[name]
    )

"""Reference implementations of each result in DuckDB SQL, used to cross-check the Spark code.

The statements live in a `sql` folder next to the code that they check. They favour clarity over
performance, read the export's tables by name, and assume the default analysis date.
"""

import re
from pathlib import Path

_DEPENDENCY_PATTERN = re.compile(r"^-- Builds on: (.+)$", re.MULTILINE)


def load_statement(name: str) -> str:
    """Load the statement in `<name>.sql`, including its transitive dependencies."""
    return with_dependencies(_read_sql(name))


def with_dependencies(sql: str) -> str:
    """Prepend the dependencies declared in a statement's `-- Builds on:` lines as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{query})" for name, query in _resolve_dependencies(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _resolve_dependencies(sql: str) -> dict[str, str]:
    dependencies = {}
    for line in _DEPENDENCY_PATTERN.findall(sql):
        for name in line.split(", "):
            query = _read_sql(name)
            dependencies |= {**_resolve_dependencies(query), name: query}
    return dependencies


def _read_sql(name: str) -> str:
    for path in Path(__file__).parent.glob(f"*/sql/{name}.sql"):
        return path.read_text(encoding="utf-8")
    raise KeyError(f"There is no statement called {name}")

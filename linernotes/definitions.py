"""Reference definitions of the queries in plain SQL.

Every query with an exactly specifiable result has a `NAME.sql` file next to it, written in the DuckDB dialect
for clarity rather than scalability. The tests compare the Spark jobs against these definitions. A definition
references tables, and optionally other definitions, by name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def definition_files() -> dict[str, Path]:
    """Return a mapping from definition name to SQL file path."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def get_definition_sql(name: str) -> str:
    """Return a self-contained SQL statement for the named definition."""
    return with_definitions(f"SELECT * FROM {definition_files()[name].stem}")


def with_definitions(statement: str) -> str:
    """Prefix a SELECT with a CTE for each definition it depends on, directly or transitively."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in definition_files() and name not in dependencies:
                body = definition_files()[name].read_text(encoding="utf-8")
                collect_dependencies(body)
                dependencies[name] = body

    collect_dependencies(statement)
    ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in dependencies.items())
    return f"WITH {ctes}\n{statement}" if dependencies else statement

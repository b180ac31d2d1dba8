"""Reference SQL definitions of the jobs' expected output.

Each package stores them in its ``sql`` directory, one file per result, in the DuckDB dialect. They
favour readability over scalability, and the tests validate the Spark jobs against them. A
``-- uses: a, b`` directive includes other definitions as CTEs named after their files.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def definition(name: str) -> str:
    """Return a definition as a self-contained query over the tables in a plain data directory."""
    return with_dependencies(_read_sql(name))


def with_dependencies(query: str) -> str:
    """Prepend a query's direct and transitive dependencies as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for names in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for name in names.split(", "):
                if name not in dependencies:
                    collect_dependencies(_read_sql(name))
                    dependencies[name] = _read_sql(name)

    collect_dependencies(query)
    if not dependencies:
        return query
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")

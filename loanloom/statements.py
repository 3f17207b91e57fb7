"""Reference DuckDB SQL for cross-checking query results on a second engine.

Each statement is stored in ``<package>/sql/<name>.sql``. It references input tables by name and
may depend on other statements, declared in a comment line ``-- uses: one, another``.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_USES = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _read_sql_files() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _dependencies(name: str) -> dict[str, list[str]]:
    deps = [
        dep
        for line in _USES.findall(_read_sql_files()[name])
        for dep in line.split(", ")
    ]
    graph = {name: deps}
    for dep in deps:
        graph |= _dependencies(dep)
    return graph


def has_statement(name: str) -> bool:
    """Return whether a SQL statement exists for ``name``."""
    return name in _read_sql_files()


def build_statement(name: str) -> str:
    """Build a self-contained query for the named statement, with its dependencies as CTEs."""
    order = TopologicalSorter(_dependencies(name)).static_order()
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_read_sql_files()[cte_name]})" for cte_name in order
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"

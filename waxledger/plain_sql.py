"""Reference implementations of the named queries in plain DuckDB SQL.

The ``.sql`` files are stored next to the code they describe and are never run on Spark. They
define each result independently, and the tests compare them with the Spark output.
``${name}`` in a file refers to the result of ``name.sql``.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path
from string import Template


@cache
def _load_sql_templates() -> dict[str, Template]:
    return {
        path.stem: Template(path.read_text(encoding="utf-8"))
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return a query's transitive dependencies in topological order, followed by its own name."""
    dependencies = [
        dep
        for direct_dep in _load_sql_templates()[name].get_identifiers()
        for dep in _resolve_dependencies(direct_dep)
    ]
    return [*dict.fromkeys(dependencies), name]


def plain_sql(name: str) -> str | None:
    """Return the SQL for a named query, over views named after the tables, or None if it has no SQL equivalent."""
    if name not in _load_sql_templates():
        return None
    cte_names = {cte: cte for cte in _resolve_dependencies(name)}
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_templates()[cte].safe_substitute(cte_names)})"
        for cte in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"

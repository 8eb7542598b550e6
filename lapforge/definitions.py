"""Reference SQL definitions for queries that have an exact result.

Each definition lives in the ``sql`` folder next to the query's code. They are written for DuckDB, are not
optimised for scale, and provide the expected results when testing the Spark jobs. A definition references
input tables by name and lists the definitions it depends on after ``-- uses:``.
``<<stg_laps with raw_laps = other>>`` includes a definition with one of its inputs replaced.
"""

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def list_definitions() -> list[str]:
    """Return the names of all SQL definitions."""
    return list(_SQL_FILES)


def render_definition(
    name: str, replaced_table: str | None = None, replacement_table: str | None = None
) -> str:
    """Render a self-contained SQL statement, optionally substituting ``replacement_table`` for ``replaced_table``."""
    ctes = (
        [f"{replaced_table} AS (SELECT * FROM {replacement_table})"]
        if replaced_table
        else []
    )
    ctes += [
        f"{cte} AS (\n{_expand_includes(cte)})"
        for cte in _resolve_dependencies(name, replaced_table)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _expand_includes(name: str) -> str:
    return re.sub(
        r"<<(\w+) with (\w+) = (\w+)>>",
        lambda match: render_definition(*match.groups()),
        _read_sql(name),
    )


def _resolve_dependencies(name: str, replaced_table: str | None) -> list[str]:
    uses_text = " ".join(re.findall(r"^-- uses:(.*)", _read_sql(name), re.MULTILINE))
    direct_deps = [
        dep for dep in re.findall(r"\w+", uses_text) if dep != replaced_table
    ]
    return [
        *dict.fromkeys(
            cte
            for dep in direct_deps
            for cte in _resolve_dependencies(dep, replaced_table)
        ),
        name,
    ]


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")

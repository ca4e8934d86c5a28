"""Load the DuckDB reference SQL stored alongside the queries.

A file may start with ``-- uses: a, b`` to declare dependencies on other files and query their results by name.
"""

from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
_USES_PREFIX = "-- uses: "


def has_expected_sql(name: str) -> bool:
    """Return whether the named query has a reference SQL file."""
    return name in _SQL_FILES


def build_expected_sql(name: str) -> str:
    """Build a single statement that reads only the input tables, with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_read_sql(dep)})" for dep in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    first_line = _read_sql(name).partition("\n")[0]
    direct_deps = (
        first_line.removeprefix(_USES_PREFIX).split(", ")
        if first_line.startswith(_USES_PREFIX)
        else []
    )
    return list(
        dict.fromkeys(
            [
                *(
                    dep
                    for direct_dep in direct_deps
                    for dep in _resolve_dependencies(direct_dep)
                ),
                name,
            ]
        )
    )

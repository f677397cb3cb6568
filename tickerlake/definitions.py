"""Load the reference SQL definitions from each query package's ``sql`` directory.

Definitions specify each query's expected result in DuckDB SQL, independently of the Spark implementation, and
the tests compare the two. A ``-- uses:`` line declares dependencies on other definitions. ``${name}`` inlines
another definition in full, so its table references resolve in the scope where it is inlined.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def is_defined(name: str) -> bool:
    """Return whether a SQL definition with this name exists."""
    return name in _SQL_FILES


def get_sql_definition(name: str) -> str:
    """Build a self-contained SQL statement over the input tables, with dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    ctes: dict[str, str] = {}
    for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            ctes |= _resolve_dependencies(dependency)
    return ctes | {
        name: re.sub(r"\$\{(\w+)\}", lambda match: get_sql_definition(match[1]), sql)
    }

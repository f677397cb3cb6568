"""Helpers for safely quoting identifiers and rendering Python values in Spark SQL."""

import re
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal

LiteralValue = str | bool | int | float | Decimal | date | datetime | None


def quoted(name: str) -> str:
    """Quote a column or table name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column_list(names: Iterable[str]) -> str:
    """Format names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quoted, names))


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Convert a ``{name: expression}`` mapping to aliased select expressions."""
    return [
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    ]


def literal(value: LiteralValue) -> str:
    """Render a Python value as a SQL literal. Datetimes are timezone-naive."""
    match value:
        case None:
            return "NULL"
        case str():
            return "'" + re.sub(r"([\\'{])", r"\\\1", value) + "'"
        case datetime():
            return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case float():
            return f"CAST('{value}' AS DOUBLE)"
        case int() | Decimal():
            return str(value)
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def explode_records(records: Iterable[Mapping[str, str]]) -> str:
    """Build a SQL generator that explodes each input row into one row per ``{column: expression}`` record."""
    structs = ", ".join(
        f"struct({', '.join(alias_expressions(record))})" for record in records
    )
    return f"inline(array({structs}))"

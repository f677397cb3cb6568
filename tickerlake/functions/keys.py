"""Deterministic hash keys that need no coordination between executors and are stable across rebuilds."""

from collections.abc import Sequence

from tickerlake.functions.sql import column_list, literal

# Placeholder for null key fields; matches the one used for keys in existing warehouses.
NULL_TOKEN = "_dbt_utils_surrogate_key_null_"


def surrogate_key(
    fields: Sequence[str], separator: str = "-", null_token: str = NULL_TOKEN
) -> str:
    """Compute the MD5 hex digest of the fields, cast to strings and joined by ``separator``."""
    parts = ", ".join(
        f"coalesce(CAST({field} AS STRING), {literal(null_token)})" for field in fields
    )
    return f"md5(concat_ws({literal(separator)}, {parts}))"


def fingerprint(columns: Sequence[str]) -> str:
    """Compute a SHA-256 row hash for comparing wide rows cheaply. Nulls and empty strings hash differently."""
    options = "map('timestampFormat', 'yyyyMMddHHmmssSSSSSSX', 'timestampNTZFormat', 'yyyyMMddHHmmssSSSSSS')"
    return f"sha2(to_json(struct({column_list(columns)}), {options}), 256)"

"""Null-safe arithmetic for sparse financial statements, where any value may be missing."""


def safe_add(*terms: str) -> str:
    """Sum the terms, treating null as 0."""
    return "(" + " + ".join(f"coalesce({term}, 0)" for term in terms) + ")"


def safe_subtract(*terms: str) -> str:
    """Subtract the remaining terms from the first, treating null as 0."""
    return "(" + " - ".join(f"coalesce({term}, 0)" for term in terms) + ")"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null if either operand is null or the denominator is 0."""
    return f"(CAST({numerator} AS DOUBLE) / nullif(CAST({denominator} AS DOUBLE), 0))"

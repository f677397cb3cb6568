"""Aggregation helpers that take SQL expressions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.sql import alias_expressions, quoted


def summarise(
    rows: DataFrame, keys: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Group by ``keys`` and compute a column for each ``{name: aggregate}``. With no keys, return a single row."""
    return rows.groupBy(*(F.expr(quoted(key)) for key in keys)).agg(
        *map(F.expr, alias_expressions(aggregates))
    )


def with_totals(rows: DataFrame, aggregates: Mapping[str, str]) -> DataFrame:
    """Add a ``totals`` struct of global aggregates to every row, using a scalar subquery.

    ``rows`` is read twice, so checkpoint it first if it is expensive to compute.
    """
    totals_df = rows.selectExpr(f"struct({', '.join(alias_expressions(aggregates))})")
    return rows.withColumn("totals", totals_df.scalar())

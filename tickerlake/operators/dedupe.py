"""Deduplication by key and detection of duplicate rows."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.sql import column_list
from tickerlake.session import checkpoint_dataframe


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``. Null keys are treated as equal.

    Spark plans this as a window group limit on both sides of the shuffle, so each task shuffles one row per key,
    however many duplicates it reads.
    """
    rank_expr = (
        f"row_number() OVER (PARTITION BY {column_list(keys)} ORDER BY {order_by})"
    )
    return df.selectExpr("*", f"{rank_expr} AS _rank").filter("_rank = 1").drop("_rank")


def deduplicate_by_latest_load(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate an append-only table, keeping the most recently loaded row for each key."""
    return first_per_key(df, keys, "load_timestamp DESC")


class DuplicateAudit(NamedTuple):
    """Duplicated rows with their ``copies`` and ``surplus`` counts, the deduplicated table, and the total surplus."""

    repeated: DataFrame
    distinct_rows: DataFrame
    total_surplus: int


def audit_duplicates(df: DataFrame) -> DuplicateAudit:
    """Find exact duplicate rows, computing all three results from a single pre-aggregated shuffle."""
    counts_df = checkpoint_dataframe(
        df.groupBy(*df.columns).agg(F.expr("count(*) AS copies"))
    )
    duplicates_df = counts_df.filter("copies > 1").selectExpr(
        "*", "copies - 1 AS surplus"
    )
    total_surplus = duplicates_df.selectExpr("coalesce(sum(surplus), 0)").first()[0]
    return DuplicateAudit(duplicates_df, counts_df.drop("copies"), total_surplus)

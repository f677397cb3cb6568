"""Data quality checks. Each returns its violations, so a table passes when the result is empty."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tickerlake.functions.casts import timestamp_to_date
from tickerlake.functions.rules import GroupRule
from tickerlake.functions.sql import (
    LiteralValue,
    column_list,
    literal,
    quoted,
    explode_records,
)
from tickerlake.operators.aggregate import summarise
from tickerlake.operators.joins import join_lookup
from tickerlake.operators.ordering import with_neighbour
from tickerlake.operators.partitioning import repartition_by_row_count
from tickerlake.operators.reshape import label_matches

# The comparison that must hold between a range's upper bound and the next range's lower bound.
_GAP_RULES = {"allowed": "<=", "not_allowed": "=", "required": "<"}

# Aggregates that compute each test's failure count from the output of compare_counts and symmetric_difference.
COUNT_FAILURES = {
    "equal_rowcount": "coalesce(sum(diff_count), 0)",
    "fewer_rows_than": "coalesce(sum(fewer_rows_delta), 0)",
    "cardinality_equality": "coalesce(sum(unmatched_pairs), 0)",
}
DIFFERENCE_FAILURES = {
    "equality": "count(*) + abs(count_if(which_diff = 'a_minus_b') - count_if(which_diff = 'b_minus_a'))"
}


def find_rule_violations(
    rows: DataFrame, rules: Mapping[LiteralValue, str], label_column: str = "rule_name"
) -> DataFrame:
    """Return one row per input row and violated rule, with the rule's key in ``label_column``."""
    return label_matches(rows, rules, label_column)


def find_group_rule_violations(
    rows: DataFrame, group_by: Sequence[str], rules: Mapping[str, GroupRule]
) -> DataFrame:
    """Return ``check_name``, ``row_count`` and ``observed`` per group and violated rule, using one aggregation."""
    aggregates = {"row_count": "count(*)"}
    result_records = []
    for index, (name, rule) in enumerate(rules.items()):
        aggregates[f"_observed{index}"] = (
            f"CASE WHEN {rule.broken} THEN CAST({rule.observed} AS DOUBLE) END"
        )
        result_records.append(
            {
                "check_name": literal(name),
                "row_count": "row_count",
                "observed": f"_observed{index}",
            }
        )
    aggregated_df = summarise(rows, group_by, aggregates)
    return aggregated_df.selectExpr(
        *map(quoted, group_by), explode_records(result_records)
    ).filter("observed IS NOT NULL")


def repeated_keys(
    rows: DataFrame, keys: Sequence[str], details: Mapping[str, str] | None = None
) -> DataFrame:
    """Return duplicate keys, including null keys, with ``n_records`` and any ``details`` aggregates.

    Keys are mostly unique, so map-side aggregation would buffer a whole input split without reducing the shuffle.
    Large tables are therefore repartitioned first, into partitions of bounded size.
    """
    repartitioned_df = repartition_by_row_count(rows, keys, rows.count())
    return summarise(
        repartitioned_df, keys, {"n_records": "count(*)", **(details or {})}
    ).filter("n_records > 1")


def find_orphans(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return child rows whose non-null ``foreign_key`` matches no ``parent_key``. Apply any filters beforehand."""
    parent_keys_df = parent_df.selectExpr(
        f"{quoted(parent_key)} AS {quoted(foreign_key)}"
    ).distinct()
    return join_lookup(
        child_df.filter(f"{quoted(foreign_key)} IS NOT NULL"),
        parent_keys_df,
        [foreign_key],
        "left_anti",
    )


def find_stale_groups(
    rows: DataFrame,
    column: str,
    unit: str,
    max_age: int,
    now: datetime,
    group_by: Sequence[str] = (),
    ignore_time: bool = False,
) -> DataFrame:
    """Return groups whose ``most_recent`` value is older than ``threshold``, ``max_age`` units before ``now``."""
    most_recent = f"max({quoted(column)})"
    threshold = f"timestampadd({unit}, {-max_age}, {literal(now)})"
    if ignore_time:
        most_recent = timestamp_to_date(most_recent)
        threshold = timestamp_to_date(threshold)
    freshness_df = summarise(
        rows, group_by, {"most_recent": most_recent, "threshold": threshold}
    )
    return freshness_df.filter("most_recent < threshold")


def _count_rows_per_side(
    df_a: DataFrame, df_b: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count each side's rows per key. Aggregating a union matches null keys and reduces hot keys before the shuffle."""
    union_df = df_a.selectExpr(*map(quoted, keys), "true AS _in_a").union(
        df_b.selectExpr(*map(quoted, keys), "false")
    )
    return summarise(
        union_df, keys, {"count_a": "count_if(_in_a)", "count_b": "count_if(NOT _in_a)"}
    )


def compare_counts(
    df_a: DataFrame, df_b: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return both tables' row counts per group, with failure metrics for three tests.

    ``diff_count`` tests for equal row counts, ``fewer_rows_delta`` for ``df_a`` having fewer rows, and
    ``unmatched_pairs`` for equal cardinality. A test's failure count is the sum of its column.
    """
    return _count_rows_per_side(df_a, df_b, group_by).selectExpr(
        "*",
        "abs(count_a - count_b) AS diff_count",
        "if(count_a < count_b, 0, greatest(count_a - count_b, 1)) AS fewer_rows_delta",
        "if(count_a = count_b, 0, least(count_a, 1) + least(count_b, 1)) AS unmatched_pairs",
    )


def symmetric_difference(
    df_a: DataFrame, df_b: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the distinct combinations of ``columns`` found on only one side, tagged by ``which_diff``."""
    columns = columns or df_a.columns
    unmatched_df = _count_rows_per_side(df_a, df_b, columns).filter(
        "count_a = 0 OR count_b = 0"
    )
    return unmatched_df.selectExpr(
        "if(count_b = 0, 'a_minus_b', 'b_minus_a') AS which_diff", *map(quoted, columns)
    )


def find_conflicting_ranges(
    rows: DataFrame,
    lower: str,
    upper: str,
    group_by: Sequence[str] = (),
    *,
    gaps: str = "allowed",
    allow_empty: bool = False,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Return ranges that are malformed or conflict with the next range in their group, adding ``next_lower_bound``.

    ``gaps`` between consecutive ranges are ``allowed``, ``not_allowed`` or ``required``. A null bound always fails.
    """
    if gaps not in _GAP_RULES:
        raise ValueError(f"gaps must be one of {list(_GAP_RULES)}, not {gaps!r}")
    lower_bound = quoted(lower)
    upper_bound = quoted(upper)
    bounds_condition = f"{lower_bound} {'<=' if allow_empty else '<'} {upper_bound}"
    gap_condition = (
        f"next IS NULL OR {upper_bound} {_GAP_RULES[gaps]} next.{lower_bound}"
    )
    return (
        with_neighbour(
            rows, group_by, column_list([lower, upper, *tie_break]), [lower], "next"
        )
        .filter(f"({bounds_condition} AND ({gap_condition})) IS NOT TRUE")
        .selectExpr("* EXCEPT (next)", f"next.{lower_bound} AS next_lower_bound")
    )


def find_sequence_breaks(
    rows: DataFrame,
    column: str,
    step: int = 1,
    unit: str | None = None,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return rows whose value is not the group's ``previous_value`` plus ``step``, in calendar ``unit`` if given."""
    value = quoted(column)
    previous_value = f"previous.{quoted(column)}"
    if unit is None:
        break_condition = f"{value} <> {previous_value} + {step}"
    else:
        break_condition = f"CAST({value} AS TIMESTAMP_NTZ) <> timestampadd({unit}, {step}, CAST({previous_value} AS TIMESTAMP_NTZ))"
    lagged_df = with_neighbour(
        rows.filter(f"{value} IS NOT NULL"), group_by, value, [column], "previous"
    )
    return lagged_df.filter(break_condition).selectExpr(
        "* EXCEPT (previous)", f"{previous_value} AS previous_value"
    )

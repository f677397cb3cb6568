"""Distributed row numbering and lag/lead over a whole table or a very large group.

A window function would send all these rows through one task. Instead, the rows are range partitioned and sorted,
and each partition is processed independently. Only one summary row per shuffle partition is collected and
broadcast back to handle partition boundaries.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.sql import column_list, quoted
from tickerlake.operators.aggregate import summarise
from tickerlake.session import checkpoint_dataframe, create_small_dataframe

# Per side: the window function, the aggregate that selects a partition's boundary row, and the partition sort order.
_SIDES = {
    "previous": ("lag", "max_by", "ascending"),
    "next": ("lead", "min_by", "descending"),
}


def with_position(
    df: DataFrame, order_by: str, output_column: str, count_name: str | None = None
) -> DataFrame:
    """Add consecutive row numbers from 1 as ``output_column``, and optionally the total row count as ``count_name``."""
    sorted_df = _sort_into_partitions(df, order_by)
    partition_stats = sorted(
        summarise(
            sorted_df, ["_slice"], {"size": "count(*)", "last_id": "max(_id)"}
        ).collect()
    )
    running_totals = accumulate(stats.size for stats in partition_stats)
    offsets = [
        (stats["_slice"], total - stats.last_id)
        for stats, total in zip(partition_stats, running_totals, strict=True)
    ]
    offsets_df = create_small_dataframe(
        df.sparkSession, offsets, "_slice int, _shift bigint"
    )

    select_exprs = [
        *map(quoted, df.columns),
        f"_id + _shift AS {quoted(output_column)}",
    ]
    if count_name:
        select_exprs.append(
            f"{sum(stats.size for stats in partition_stats)}L AS {quoted(count_name)}"
        )
    return sorted_df.join(F.broadcast(offsets_df), "_slice").selectExpr(*select_exprs)


def with_neighbour(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: str,
    columns: Sequence[str],
    side: str,
) -> DataFrame:
    """Add a struct, named after ``side``, with ``columns`` from the ``previous`` or ``next`` row in the group.

    The struct is null if there is no such row. If ``group_by`` is empty, the whole table is one group.
    """
    window_func, boundary_agg, sort_order = _SIDES[side]
    group_key = f"struct({column_list(group_by) or 0})"
    row_struct = (
        f"struct({group_key} AS owner, struct({column_list(columns)}) AS value)"
    )
    sorted_df = _sort_into_partitions(df, ", ".join([*map(quoted, group_by), order_by]))

    boundaries_df = summarise(
        sorted_df, ["_slice"], {"_across": f"{boundary_agg}({row_struct}, _id)"}
    )
    sorted_boundaries = boundaries_df.toArrow().sort_by([("_slice", sort_order)])
    shifted_boundaries = sorted_boundaries[:-1].set_column(
        0, "_slice", sorted_boundaries["_slice"][1:]
    )
    boundary_lookup_df = df.sparkSession.createDataFrame(
        shifted_boundaries, boundaries_df.schema
    )

    neighbour_expr = f"coalesce({window_func}({row_struct}) OVER (PARTITION BY _slice ORDER BY _id), _across)"
    return (
        sorted_df.repartitionById(max(len(sorted_boundaries), 1), "_slice")
        .join(F.broadcast(boundary_lookup_df), "_slice", "left")
        .selectExpr("*", f"{neighbour_expr} AS _nearest")
        .selectExpr(
            *map(quoted, df.columns),
            f"if(_nearest.owner = {group_key}, _nearest.value, NULL) AS {side}",
        )
    )


def _sort_into_partitions(df: DataFrame, order_by: str) -> DataFrame:
    """Sort globally and add partition and row IDs.

    Range partition bounds are sampled, so the result is checkpointed to give every later read the same partitions.
    """
    sorted_df = df.sparkSession.sql(
        "SELECT * FROM {rows} ORDER BY " + order_by, rows=df
    )
    indexed_df = sorted_df.selectExpr(
        "*", "spark_partition_id() AS _slice", "monotonically_increasing_id() AS _id"
    )
    return checkpoint_dataframe(indexed_df)

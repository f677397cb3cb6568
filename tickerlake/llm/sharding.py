"""Hilbert curve sharding over multiple metadata columns, using only built-in DataFrame functions.

Rows that are adjacent on the curve are close in every dimension. A contiguous range of the curve therefore has a
small bounding box, so a filter on any of the columns can skip most files using their min/max statistics.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.sql import quoted
from tickerlake.llm.corpus import passthrough_columns
from tickerlake.llm.scratch import Scratch, write_table
from tickerlake.operators.aggregate import summarise
from tickerlake.session import create_small_dataframe

MAX_DIMENSIONS = 5
MAX_INDEX_BITS = 52

_ADDED_COLUMNS = ["curve_index", "slot", "shard", "run"]


def write_shards(
    df: DataFrame,
    path: str,
    dimensions: Sequence[str],
    n_shards: int,
    then_by: Sequence[str] = (),
    bits: int = 8,
) -> DataFrame:
    """Sort rows by Hilbert index and write them as ``n_shards`` shards whose row counts differ by at most one.

    Returns the rows written to the new directory ``path``. Adds ``curve_index``, ``shard``, ``slot`` (consecutive
    from 0 within each shard) and ``run`` (the range of the curve stored in one partition directory), replacing any
    existing columns with those names. Each dimension is split into ``2 ** bits`` quantile buckets, nulls first.
    Rows in the same grid cell are ordered by ``then_by``; remaining ties and duplicates get consecutive slots in
    nondeterministic order, and a skewed cell is split across as many tasks as needed. No rows are dropped, and
    empty input produces an empty directory.
    """
    spark = df.sparkSession
    with Scratch(spark) as scratch:
        bucket_cols = [
            _quantile_bucket(df, name, bits, scratch).alias(f"cell_{axis}")
            for axis, name in enumerate(dimensions)
        ]
        indexed_df = df.select(F.struct("*").alias("row"), *bucket_cols).select(
            "row",
            curve_index(
                [f"cell_{axis}" for axis in range(len(bucket_cols))], bits
            ).alias("curve_index"),
            F.spark_partition_id().alias("origin"),
        )
        runs_df = _sorted_runs(
            indexed_df,
            ["curve_index", *(f"row.{quoted(name)}" for name in then_by), "origin"],
            scratch,
        )
        offsets_df, total_rows = _run_offsets(runs_df, "count(*)")
        sharded_df = (
            runs_df.join(offsets_df, "run")
            .selectExpr(
                "*",
                "before + place AS rank",
                f"int((before + place) * {n_shards} div {total_rows}) AS shard",
            )
            .withColumn(
                "slot",
                F.expr(
                    f"rank - (shard * {total_rows}L + {n_shards - 1}) div {n_shards}"
                ),
            )
            .selectExpr(
                *(f"row.{name}" for name in passthrough_columns(df, _ADDED_COLUMNS)),
                *_ADDED_COLUMNS,
            )
        )
        write_table(
            sharded_df.sortWithinPartitions("shard", "run", "slot"),
            path,
            "shard",
            "run",
        )
    return spark.read.schema(sharded_df.schema).parquet(path)


def run_bounds(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each run's bounding box as ``min_<name>`` and ``max_<name>``, so readers can prune files up front."""
    bounds = {
        f"{agg}_{name}": f"{agg}({quoted(name)})"
        for name in dimensions
        for agg in ("min", "max")
    }
    return summarise(sharded_df, ["shard", "run"], {"n_rows": "count(*)", **bounds})


def curve_index(coordinates: Sequence[str], bits: int) -> Column:
    """Return the Hilbert index of a point whose integer coordinate columns lie in ``[0, 2 ** bits)``.

    Starting from the most significant bit, the point's corner and the curve's orientation determine the next digit
    and orientation. The accumulator packs both as ``index_prefix * n_orientations + orientation``.
    """
    n_dims = len(coordinates)
    if not 1 <= n_dims <= MAX_DIMENSIONS or not 1 <= n_dims * bits <= MAX_INDEX_BITS:
        raise ValueError(
            f"the curve takes 1 to {MAX_DIMENSIONS} dimensions and {MAX_INDEX_BITS} bits in all"
        )
    n_corners = 1 << n_dims
    n_orientations = n_dims << n_dims
    corner_expr = " + ".join(
        f"getbit({quoted(name)}, level) * {1 << axis}"
        for axis, name in enumerate(coordinates)
    )
    transition_expr = f"array({', '.join(map(str, _hilbert_transitions(n_dims)))})[int(value % {n_orientations}) * {n_corners} + {corner_expr}]"
    merge_expr = f"(value, level) -> value div {n_orientations} * {n_corners * n_orientations} + {transition_expr}"
    return F.expr(
        f"aggregate(sequence({bits - 1}, 0, -1), 0L, {merge_expr}) div {n_orientations}"
    )


def _hilbert_transitions(n_dims: int) -> list[int]:
    """Build the state transition table that maps (orientation, corner) to (digit, next orientation).

    An orientation is the corner at which the curve enters a cube, and the axis along which it leaves.
    See Hamilton, "Compact Hilbert Indices" (2006).
    """
    n_corners = 1 << n_dims

    def rotated_gray_code(value: int, shift: int) -> int:
        gray = value ^ value >> 1
        return (gray << shift | gray >> (n_dims - shift)) % n_corners

    transitions = [0] * (n_dims * n_corners * n_corners)
    for orientation in range(n_dims * n_corners):
        entry, axis = divmod(orientation, n_dims)
        for digit in range(n_corners):
            next_entry = entry ^ rotated_gray_code(max(digit - 1, 0) // 2 * 2, axis + 1)
            even_digit = digit + digit % 2
            next_axis = (
                axis + max((even_digit & -even_digit).bit_length(), 1)
            ) % n_dims
            corner = entry ^ rotated_gray_code(digit, axis + 1)
            transitions[orientation * n_corners + corner] = (
                digit * n_corners + next_entry
            ) * n_dims + next_axis
    return transitions


def _quantile_bucket(
    df: DataFrame, col_name: str, bits: int, scratch: Scratch
) -> Column:
    """Return a column's quantile bucket, based on exact value counts. Only the bucket boundaries are collected."""
    counts_df = summarise(
        df.selectExpr(f"{quoted(col_name)} AS value"), ["value"], {"n": "count(*)"}
    )
    runs_df = _sorted_runs(counts_df, ["value"], scratch)
    offsets_df, total_rows = _run_offsets(runs_df, "sum(n)")
    doubled_midrank = "2 * (before + sum(n) OVER (PARTITION BY run ORDER BY place)) - n"
    bucketed_df = runs_df.join(offsets_df, "run").selectExpr(
        "value", f"({doubled_midrank}) * {1 << bits} div {2 * total_rows} AS cell"
    )
    bounds = sorted(
        summarise(
            bucketed_df.filter("value IS NOT NULL"), ["cell"], {"least": "min(value)"}
        ).collect()
    )

    lower_bounds = F.array(*(F.lit(bound.least) for bound in bounds)).cast(
        f"array<{dict(counts_df.dtypes)['value']}>"
    )
    insertion_point = F.aggregate(
        F.lit([1 << level for level in range(bits, -1, -1)]),
        F.lit(0),
        lambda index, step: F.when(
            F.get(lower_bounds, index + step - 1) <= F.col(quoted(col_name)),
            index + step,
        ).otherwise(index),
    )
    return F.get(
        F.expr(f"array({', '.join(['0', *(str(bound.cell) for bound in bounds)])})"),
        insertion_point,
    )


def _sorted_runs(
    df: DataFrame, sort_cols: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Sort the rows and add their partition id (``run``) and position within the partition (``place``).

    The result is materialised because Spark samples the range boundaries, which could change on recomputation.
    """
    # The lower 33 bits of this id are the row number within the partition.
    position_expr = f"monotonically_increasing_id() % {1 << 33} AS place"
    return scratch.keep(
        df.orderBy(*sort_cols).selectExpr(
            "*", "spark_partition_id() AS run", position_expr
        )
    )


def _run_offsets(runs_df: DataFrame, size_expr: str) -> tuple[DataFrame, int]:
    """Return each run's starting offset (``before``) and the total size, as measured by ``size_expr``.

    There is one offset row per shuffle partition. The total defaults to 1 for empty input.
    """
    run_sizes = dict(
        sorted(summarise(runs_df, ["run"], {"amount": size_expr}).collect())
    )
    offsets = zip(run_sizes, accumulate(run_sizes.values(), initial=0), strict=False)
    return (
        F.broadcast(
            create_small_dataframe(
                runs_df.sparkSession, offsets, "run int, before bigint"
            )
        ),
        sum(run_sizes.values()) or 1,
    )

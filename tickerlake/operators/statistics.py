"""Descriptive statistics in long format for box plots, histograms and heat maps."""

from collections.abc import Mapping, Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.casts import nan_to_null
from tickerlake.functions.sql import (
    column_list,
    literal,
    alias_expressions,
    quoted,
    explode_records,
)
from tickerlake.operators.aggregate import summarise
from tickerlake.operators.ordering import with_position
from tickerlake.operators.reshape import unpivot
from tickerlake.session import (
    checkpoint_dataframe,
    ensure_checkpointed,
    create_small_dataframe,
)

# Floating-point comparison tolerance, so rounding error cannot push a value across a boundary.
TOLERANCE = 1e-9


def box_statistics(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute summary statistics, exact quartiles, whiskers and the outlier count (1.5 IQR rule) per group.

    Exact quartiles require each group to fit in one task, so use this for bounded groups, such as one
    symbol's trading sessions. Use :func:`approximate_quantiles` for groups that grow with the data.
    """
    values = rows.selectExpr(*map(quoted, keys), f"{quoted(column)} AS value").filter(
        "value IS NOT NULL"
    )
    quartiles = f"percentile(value, array(0.25, 0.5, 0.75)) OVER (PARTITION BY {column_list(keys)})"
    iqr_margin = f"(1.5D * (q[2] - q[0]) + {TOLERANCE})"
    is_outlier = f"(value < q[0] - {iqr_margin} OR value > q[2] + {iqr_margin})"
    return summarise(
        values.selectExpr("*", f"{quartiles} AS q"),
        keys,
        {
            "value_count": "count(*)",
            "mean": "avg(value)",
            "std": "stddev_samp(value)",
            "min": "min(value)",
            "q1": "min(q[0])",
            "median": "min(q[1])",
            "q3": "min(q[2])",
            "max": "max(value)",
            "whisker_low": f"min(if({is_outlier}, q[0], least(value, q[0])))",
            "whisker_high": f"max(if({is_outlier}, q[2], greatest(value, q[2])))",
            "outlier_count": f"count_if{is_outlier}",
        },
    )


def approximate_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    quantiles: Mapping[str, float],
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate named quantiles per group and ``feature``, with a relative rank error of at most ``1 / accuracy``.

    Each task shuffles only one small sketch per group, so this scales to groups of any size.
    """
    selected_df = rows.selectExpr(*map(quoted, [*keys, *columns]))
    values = unpivot(selected_df, keys, cast_to="double", field_name="feature").filter(
        "value IS NOT NULL"
    )
    percentile_expr = f"approx_percentile(value, array({', '.join(map(literal, quantiles.values()))}), {accuracy})"
    return summarise(
        values, [*keys, "feature"], {"value_count": "count(*)", "q": percentile_expr}
    ).selectExpr(
        "* EXCEPT (q)",
        *alias_expressions(
            {name: f"q[{position}]" for position, name in enumerate(quantiles)}
        ),
    )


def _complete_rows_as_doubles(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return rows.selectExpr(
        *alias_expressions(
            {name: f"CAST({quoted(name)} AS DOUBLE)" for name in columns}
        )
    ).dropna()


class Moments(NamedTuple):
    """Range of the column at index ``position`` and its covariance with each selected column."""

    position: int
    minimum: float
    maximum: float
    covariances: list[float]
    row_count: int


def column_moments(rows: DataFrame, columns: Sequence[str]) -> list[Moments]:
    """Compute each column's moments in one pass over rows with no missing values in ``columns``.

    Returns an empty list if there are no complete rows.
    """
    # Group by column: a single aggregation over all pairs is too wide for whole-stage code generation.
    values = _complete_rows_as_doubles(rows, columns).selectExpr(
        explode_records(
            {"_column": str(position), "_value": quoted(name)}
            for position, name in enumerate(columns)
        ),
        "*",
    )
    covariance_exprs = ", ".join(
        f"covar_pop(_value, {quoted(name)})" for name in columns
    )
    aggregates = {
        "min": "min(_value)",
        "max": "max(_value)",
        "covariances": f"array({covariance_exprs})",
        "n": "count(*)",
    }
    return [
        Moments(*row) for row in summarise(values, ["_column"], aggregates).collect()
    ]


def correlation_matrix(
    rows: DataFrame, columns: Sequence[str], moments: Sequence[Moments] | None = None
) -> DataFrame:
    """Compute the Pearson correlation of every ordered column pair in one pass.

    Rows with a missing value in any of ``columns`` are excluded. Constant columns yield null, whereas
    Spark's ``corr`` would raise or return floating-point noise.
    Pass precomputed :func:`column_moments` for the same rows and columns to skip the scan.
    """
    if moments is None:
        moments = column_moments(rows, columns)
    covariance = {}
    for a, minimum, maximum, covariances, _ in moments:
        for b in range(a, len(columns)):
            covariance[a, b] = covariance[b, a] = (
                covariances[b] if minimum < maximum else None
            )
    cells = (
        (
            columns[a],
            columns[b],
            covariance.get((a, b)),
            covariance.get((a, a)),
            covariance.get((b, b)),
        )
        for a, b in product(range(len(columns)), repeat=2)
    )
    schema = "feature_a string, feature_b string, covariance double, variance_a double, variance_b double"
    matrix = create_small_dataframe(rows.sparkSession, cells, schema).coalesce(1)
    pearson_expr = "try_divide(covariance, sqrt(variance_a * variance_b))"
    row_count = moments[0].row_count if moments else 0
    return matrix.selectExpr(
        "feature_a",
        "feature_b",
        f"{pearson_expr} AS correlation",
        f"{row_count}L AS row_count",
    )


def histograms(
    rows: DataFrame,
    columns: Sequence[str],
    bins: int = 30,
    moments: Sequence[Moments] | None = None,
) -> DataFrame:
    """Count values in equal-width bins between each column's minimum and maximum, including empty bins.

    Rows with a missing value in any of ``columns`` are excluded. Bins include their lower edge, and the last
    bin also includes its upper edge. A constant column uses a range of width 1 centred on its value.
    Pass precomputed :func:`column_moments` for the same rows and columns to skip the min/max scan.
    """
    values = unpivot(
        ensure_checkpointed(_complete_rows_as_doubles(rows, columns)),
        cast_to="double",
        field_name="feature",
    )
    if moments is None:
        ranges = checkpoint_dataframe(
            summarise(
                values, ["feature"], {"minimum": "min(value)", "maximum": "max(value)"}
            )
        )
    else:
        range_rows = (
            (columns[stats.position], stats.minimum, stats.maximum) for stats in moments
        )
        ranges = create_small_dataframe(
            rows.sparkSession,
            range_rows,
            "feature string, minimum double, maximum double",
        ).coalesce(1)
    margin = "if(minimum = maximum, 0.5D, 0)"
    bounds = ranges.selectExpr(
        "feature", f"minimum - {margin} AS low", f"maximum + {margin} AS high"
    )

    bin_expr = f"least(CAST({bins} * (value - low) / (high - low) + {TOLERANCE} AS INT) + 1, {bins})"
    binned_df = values.join(F.broadcast(bounds), "feature").selectExpr(
        "feature", f"{bin_expr} AS bin"
    )
    counts = summarise(binned_df, ["feature", "bin"], {"hits": "count(*)"})
    all_bins = bounds.selectExpr("*", f"explode(sequence(1, {bins})) AS bin")
    return all_bins.join(counts, ["feature", "bin"], "left").selectExpr(
        "feature",
        "bin",
        f"low + (bin - 1) * (high - low) / {bins} AS bin_low",
        f"low + bin * (high - low) / {bins} AS bin_high",
        "coalesce(hits, 0) AS row_count",
    )


def bucket_counts(
    rows: DataFrame, column: str, low: float, high: float, buckets: int
) -> DataFrame:
    """Count rows per fixed-width bucket of ``[low, high)``; 0 is the underflow bucket and ``buckets + 1`` the overflow."""
    if buckets < 1 or low >= high:
        raise ValueError("buckets need a positive count and low < high")

    def edge_expr(index: str) -> str:
        return f"({literal(float(low))} + ({index}) * {literal(float(high - low))} / {buckets})"

    values = rows.selectExpr(
        f"{nan_to_null(f'CAST({quoted(column)} AS DOUBLE)')} AS value"
    ).filter("value IS NOT NULL")
    raw_bucket = f"CAST(width_bucket(value, {literal(float(low))}, {literal(float(high))}, {buckets}) AS INT)"
    # Rounding in width_bucket's division can assign a value near an edge to the adjacent bucket.
    bucket_expr = f"""CASE WHEN {raw_bucket} > 0 AND value < {edge_expr(f"{raw_bucket} - 1")} THEN {raw_bucket} - 1
                      WHEN {raw_bucket} <= {buckets} AND value >= {edge_expr(raw_bucket)} THEN {raw_bucket} + 1
                      ELSE {raw_bucket} END"""
    return summarise(
        values.selectExpr(f"{bucket_expr} AS bucket"),
        ["bucket"],
        {"row_count": "count(*)"},
    ).selectExpr(
        "bucket",
        f"if(bucket > 0, {edge_expr('bucket - 1')}, NULL) AS bucket_low",
        f"if(bucket <= {buckets}, {edge_expr('bucket')}, NULL) AS bucket_high",
        "row_count",
    )


def value_frequencies(
    rows: DataFrame,
    column: str,
    order_by: str = "row_count DESC",
    max_values: int | None = None,
) -> DataFrame:
    """Return distinct values with ``row_count`` and ``value_rank``, breaking ties by value with nulls last."""
    counts = summarise(rows, [column], {"row_count": "count(*)"})
    ranked_df = with_position(
        counts, f"{order_by}, {quoted(column)} NULLS LAST", "value_rank"
    )
    if max_values is not None:
        ranked_df = ranked_df.filter(f"value_rank <= {max_values}")
    return ranked_df.selectExpr("value_rank", quoted(column), "row_count")


def missing_counts(rows: DataFrame) -> dict[str, str]:
    """Map each column to an aggregate expression that counts its nulls and NaNs."""
    return {
        name: f"count(*) - count({nan_to_null(quoted(name)) if sql_type in ('double', 'float') else quoted(name)})"
        for name, sql_type in rows.dtypes
    }


def null_profile(rows: DataFrame) -> DataFrame:
    """Return ``column_name``, ``row_count`` and ``missing_count`` for every column in one scan."""
    map_entries = ", ".join(
        f"{literal(name)}, {count_expr}"
        for name, count_expr in missing_counts(rows).items()
    )
    return (
        rows.selectExpr("count(*) AS row_count", f"map({map_entries}) AS missing")
        .selectExpr("explode(missing) AS (column_name, missing_count)", "row_count")
        .selectExpr("column_name", "row_count", "missing_count")
    )


def describe_columns(rows: DataFrame) -> DataFrame:
    """Return one row per column with its 1-based position, data type, row count and non-null count."""
    column_records = (
        {
            "column_name": literal(name),
            "column_position": str(position),
            "data_type": literal(sql_type),
            "row_count": "count(*)",
            "non_null_count": f"count({quoted(name)})",
        }
        for position, (name, sql_type) in enumerate(rows.dtypes, start=1)
    )
    return rows.selectExpr(explode_records(column_records))

"""Forecasting datasets: chronological splits, per-symbol scaling and input windows.

A *sample* is a complete feature row preceded by 50 complete rows. The preceding rows are the input and its close
is the label. All steps use windows partitioned by symbol, so they add no shuffle to the feature table.
"""

from pyspark.sql import DataFrame

from tickerlake.functions.indicators import (
    SERIES_WINDOW_SPEC,
    SESSION_NUMBER,
    UNBOUNDED_WINDOW,
    previous,
)
from tickerlake.functions.sql import alias_expressions
from tickerlake.operators.aggregate import summarise
from tickerlake.operators.statistics import TOLERANCE
from tickerlake.plans.research.features import MODEL_FEATURES

BLOCKS = 5
BLOCK_ROWS = 10
WINDOW = BLOCKS * BLOCK_ROWS

# The earliest 80% of each symbol's samples are used for fitting and the rest for testing.
# Within the fitting set, the earliest 90% are used for training and the rest for validation.
FIT_PERCENT = 80
TRAIN_PERCENT = 90

BOUND_COLUMNS = [
    f"{feature}_{stat}" for feature in MODEL_FEATURES for stat in ("min", "max")
]
NON_TEST_FILTER = "split IS DISTINCT FROM 'test'"


def with_split(df: DataFrame) -> DataFrame:
    """Add ``split`` (null for non-sample rows), the per-symbol ``sample_count`` and unscaled close prices."""
    numbered_df = df.selectExpr(
        "*",
        "close_price AS actual_close",
        f"{previous('close_price')} AS previous_close",
        f"{SESSION_NUMBER} - {WINDOW} AS _sample",
        f"count(*) OVER {UNBOUNDED_WINDOW} - {WINDOW} AS sample_count",
    )
    fit_count = f"(sample_count * {FIT_PERCENT} DIV 100)"
    split_expr = f"""CASE WHEN _sample < 1 THEN NULL
                     WHEN _sample <= {fit_count} * {TRAIN_PERCENT} DIV 100 THEN 'train'
                     WHEN _sample <= {fit_count} THEN 'validation'
                     ELSE 'test' END"""
    return numbered_df.selectExpr("* EXCEPT (_sample)", f"{split_expr} AS split")


def _bound_expressions(condition: str = "true") -> dict[str, str]:
    return {
        f"{feature}_{stat}": f"{stat}(CASE WHEN {condition} THEN {feature} END)"
        for feature in MODEL_FEATURES
        for stat in ("min", "max")
    }


def compute_feature_bounds(df: DataFrame) -> DataFrame:
    """Return one row per symbol with ``<feature>_min`` and ``<feature>_max``."""
    return summarise(df, ["symbol"], _bound_expressions())


def with_feature_bounds(df: DataFrame, condition: str = "true") -> DataFrame:
    """Add the :func:`compute_feature_bounds` columns to every row, computed over rows matching ``condition``."""
    bound_exprs = {
        name: f"{expr} OVER {UNBOUNDED_WINDOW}"
        for name, expr in _bound_expressions(condition).items()
    }
    return df.selectExpr("*", *alias_expressions(bound_exprs))


def min_max_scale(df: DataFrame) -> DataFrame:
    """Min-max scale each feature using its bound columns, without clipping. Constant features are only shifted to 0."""

    def scale_expr(feature: str) -> str:
        low, high = f"{feature}_min", f"{feature}_max"
        return f"""CASE WHEN {high} - {low} >= {TOLERANCE} THEN ({feature} - {low}) / ({high} - {low})
                        WHEN {feature} BETWEEN {low} AND {high} THEN 0
                        ELSE {feature} - {low} END"""

    column_exprs = {
        name: scale_expr(name) if name in MODEL_FEATURES else name
        for name in df.columns
    }
    return df.selectExpr(*alias_expressions(column_exprs))


def unscale_close_expr(value: str) -> str:
    """Return a SQL expression that converts a scaled close back to a price."""
    return f"({value} * (close_price_max - close_price_min) + close_price_min)"


def scale_by_training_period(df: DataFrame) -> DataFrame:
    """Scale using bounds from before the test period to avoid data leakage. Symbols with no samples are dropped."""
    split_df = with_split(df).filter("sample_count > 0")
    scaled_df = min_max_scale(with_feature_bounds(split_df, NON_TEST_FILTER))
    return scaled_df.selectExpr(
        "symbol", "date", f"{NON_TEST_FILTER} AS in_training", *MODEL_FEATURES
    )


def build_sequence_samples(df: DataFrame) -> DataFrame:
    """Return one row per sample, with its scaled input as ``inputs`` (50 x 8) and ``blocks`` (5 x 10 x 8).

    This is the export format for external training tools. It is 100 times the size of the feature rows, so
    the models in this package build their windows inside their tasks instead.

    Each symbol's rows, bounded by the number of trading days, are collected into one array and sliced for
    each input. A sliding window frame would collect every row 50 times.
    """
    row_expr = f"struct(date, split, array({', '.join(MODEL_FEATURES)}) AS step)"
    series_df = summarise(
        min_max_scale(with_feature_bounds(with_split(df))),
        ["symbol"],
        {"series": f"sort_array(collect_list({row_expr}))"},
    )
    eligible_df = series_df.filter(f"size(series) > {WINDOW}").selectExpr(
        "*", "series.step AS steps"
    )
    samples = eligible_df.selectExpr(
        "*", f"explode(sequence(0, size(series) - {WINDOW + 1})) AS start"
    ).selectExpr(
        "symbol",
        f"series[start + {WINDOW}].date AS date",
        "series[start].date AS window_start",
        f"series[start + {WINDOW}].split AS split",
        f"steps[start + {WINDOW}][{MODEL_FEATURES.index('close_price')}] AS label",
        f"slice(steps, start + 1, {WINDOW}) AS inputs",
    )
    block_exprs = ", ".join(
        f"slice(inputs, {start + 1}, {BLOCK_ROWS})"
        for start in range(0, WINDOW, BLOCK_ROWS)
    )
    return samples.selectExpr("*", f"array({block_exprs}) AS blocks")


def compute_sequence_checksums(samples: DataFrame) -> DataFrame:
    """Replace the arrays with checksums that consumers can verify: a position-weighted sum and block means.

    Rows are exploded and re-aggregated within the same task. This uses code generation and is several times
    faster than Spark's interpreted higher-order array functions.
    """
    feature_count = len(MODEL_FEATURES)
    keys = [name for name in samples.columns if name not in ("inputs", "blocks")]
    row_index = f"(block * {BLOCK_ROWS} + row_in_block)"
    step_sums = (
        samples.selectExpr("*", "posexplode(blocks) AS (block, block_rows)")
        .selectExpr("*", "posexplode(block_rows) AS (row_in_block, step)")
        .selectExpr(
            *keys,
            "block",
            "step",
            f"inputs[{row_index}] AS flat",
            f"CAST({row_index} * {feature_count} AS DOUBLE) AS before",
        )
        .selectExpr(
            *keys,
            "block",
            " + ".join(f"(before + {j + 1}) * flat[{j}]" for j in range(feature_count))
            + " AS weighted",
            " + ".join(f"step[{j}]" for j in range(feature_count)) + " AS plain",
        )
    )
    block_means = {
        f"block_{b + 1}": f"sum(if(block = {b}, plain, 0)) / {BLOCK_ROWS * feature_count}"
        for b in range(BLOCKS)
    }
    return summarise(step_sums, keys, {"weighted_sum": "sum(weighted)", **block_means})

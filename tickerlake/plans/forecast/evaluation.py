"""Forecast evaluation against held-out close prices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickerlake.functions.indicators import SESSION_NUMBER, UNBOUNDED_WINDOW
from tickerlake.functions.sql import literal, explode_records
from tickerlake.operators.aggregate import summarise
from tickerlake.plans.forecast.datasets import with_split
from tickerlake.plans.research.series import get_latest_sessions

METRICS = ("mse", "rmse", "mae", "r2", "mape")

# Grade the fit by R-squared, the proportion of variance explained.
GRADE_EXPR = (
    "CASE WHEN r2 > 0.9 THEN 'high' WHEN r2 > 0.7 THEN 'fair' ELSE 'needs_tuning' END"
)


def predict_naive_baseline(df: DataFrame) -> DataFrame:
    """Use the previous close as the baseline prediction for each test sample."""
    test_df = with_split(df).filter("split = 'test'")
    return test_df.selectExpr(
        "symbol", "date", "actual_close", "previous_close AS predicted_close"
    )


def error_metric_expressions(prediction_column: str) -> dict[str, str]:
    """Return aggregate expressions for the error metrics of ``prediction_column`` against ``actual_close``."""
    error = f"(actual_close - {prediction_column})"
    mse = f"avg({error} * {error})"
    return {
        "mse": mse,
        "rmse": f"sqrt({mse})",
        "mae": f"avg(abs{error})",
        "r2": f"CASE WHEN min(actual_close) < max(actual_close) THEN 1 - {mse} / var_pop(actual_close) END",
        "mape": f"100 * avg(abs({error} / nullif(actual_close, 0)))",
    }


def _aggregate_and_grade(
    predictions: DataFrame, keys: Sequence[str], extra_aggregates: dict[str, str]
) -> DataFrame:
    return summarise(
        predictions,
        keys,
        extra_aggregates | error_metric_expressions("predicted_close"),
    ).selectExpr("*", f"{GRADE_EXPR} AS grade")


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Compute the five metrics and the ``grade`` of ``predicted_close`` for each symbol."""
    return _aggregate_and_grade(predictions, ["symbol"], {"test_count": "count(*)"})


def evaluate_against_baseline(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the :func:`evaluate_predictions` metrics by ``keys``, plus the fitted sample count and baseline RMSE."""
    baseline_rmse = error_metric_expressions("previous_close")["rmse"]
    extra_aggregates = {
        "train_count": "max(fit_count)",
        "test_count": "count(*)",
        "baseline_rmse": baseline_rmse,
    }
    return _aggregate_and_grade(predictions, keys, extra_aggregates)


def compare_forecasters(
    predictions: DataFrame, forecasters: Sequence[str]
) -> DataFrame:
    """Return one row per symbol and ``metric``, with one column per forecaster."""
    aggregates = {
        f"{name}_{metric}": expr
        for name in forecasters
        for metric, expr in error_metric_expressions(name).items()
    }
    metric_records = [
        {"metric": literal(metric)} | {name: f"{name}_{metric}" for name in forecasters}
        for metric in METRICS
    ]
    return summarise(predictions, ["symbol"], aggregates).selectExpr(
        "symbol", explode_records(metric_records)
    )


def compute_recent_error(predictions: DataFrame, days: int = 10) -> DataFrame:
    """Return actual and predicted closes for each symbol's latest ``days`` sessions, with the MAE over that period."""
    abs_error = "abs(actual_close - predicted_close)"
    return get_latest_sessions(predictions, days).selectExpr(
        "symbol",
        "date",
        f"{SESSION_NUMBER} AS day_number",
        "actual_close",
        "predicted_close",
        f"{abs_error} AS abs_error",
        f"avg({abs_error}) OVER {UNBOUNDED_WINDOW} AS recent_mae",
    )

"""Build the feature table of technical indicators per symbol and trading session, and read and write it as CSV."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions import indicators
from tickerlake.functions.sql import alias_expressions
from tickerlake.operators.aggregate import summarise
from tickerlake.operators.statistics import missing_counts
from tickerlake.schemas import PRICE_COLUMNS
from tickerlake.sources.text import Buckets, CsvExport

log = logging.getLogger(__name__)

# Number of sessions before the longest moving average has a full window.
WARM_UP_SESSIONS = 20

INDICATOR_COLUMNS = "sma7 sma21 ema26 ema12 macd upper_band lower_band rsi atr return_pct volatility_14".split()
FEATURE_COLUMNS = {
    "symbol": "string",
    "date": "date",
    **dict.fromkeys(PRICE_COLUMNS, "double"),
    "volume": "bigint",
    **dict.fromkeys(INDICATOR_COLUMNS, "double"),
}

# Input features of the forecasting models, in order.
MODEL_FEATURES = (
    "close_price volume macd rsi atr return_pct volatility_14 band_width".split()
)


def feature_table(sessions: DataFrame) -> DataFrame:
    """Compute all technical indicators for each symbol and session after the warm-up period.

    All indicators are window expressions, so Spark prunes any that the caller does not use.
    """
    close = "close_price"
    prev_close = "previous_close"
    prices = sessions.selectExpr(
        "symbol",
        "date",
        *(f"CAST({c} AS DOUBLE) AS {c}" for c in PRICE_COLUMNS),
        "volume",
    )
    helper_exprs = {
        "session": indicators.SESSION_NUMBER,
        prev_close: indicators.previous(close),
    }
    numbered_prices = prices.selectExpr("*", *alias_expressions(helper_exprs))
    return_pct = indicators.return_pct(close, prev_close)
    indicator_exprs = {
        "sma7": indicators.sma(close, 7),
        "sma21": indicators.sma(close, 21),
        "ema26": indicators.ema(close, prev_close, "session", 26),
        "ema12": indicators.ema(close, prev_close, "session", 12),
        "deviation21": indicators.volatility(close, 21),
        "rsi": indicators.rsi(close, prev_close),
        "atr": indicators.atr("high_price", "low_price", prev_close),
        "return_pct": return_pct,
        "volatility_14": indicators.volatility(return_pct, 14),
    }
    derived_exprs = {
        "macd": "ema12 - ema26",
        **indicators.bollinger_bands("sma21", "deviation21"),
    }
    return (
        numbered_prices.selectExpr("*", *alias_expressions(indicator_exprs))
        .filter(f"session > {WARM_UP_SESSIONS}")
        .selectExpr(
            *alias_expressions({name: name for name in FEATURE_COLUMNS} | derived_exprs)
        )
    )


def model_features(features: DataFrame) -> DataFrame:
    """Select ``symbol``, ``date`` and the eight model features as doubles, dropping rows with a missing feature."""
    feature_exprs = {name: f"CAST({name} AS DOUBLE)" for name in MODEL_FEATURES} | {
        "band_width": "upper_band - lower_band"
    }
    return features.selectExpr(
        "symbol", "date", *alias_expressions(feature_exprs)
    ).dropna(subset=MODEL_FEATURES)


class ExportReport(NamedTuple):
    """Export metrics: rows written, duplicate rows removed, and missing values per column."""

    row_count: int
    removed_copies: int
    missing: dict[str, int]


def export_features(
    features: DataFrame, path: str, buckets: int | None = None
) -> ExportReport:
    """Overwrite the feature file without exact duplicates. Metrics are observed during the write, with no extra scan.

    If ``features`` is partitioned by symbol, pass the number of partitions as ``buckets``. Readers then recover the
    same partitioning and avoid a shuffle in per-symbol operations.
    """
    deduplicated = summarise(features, features.columns, {"copies": "count(*)"})
    metric_exprs = {
        "row_count": "count(*)",
        "removed_copies": "coalesce(sum(copies - 1), 0)",
        **missing_counts(features),
    }
    observation = Observation()
    observed_df = deduplicated.observe(
        observation, *map(F.expr, alias_expressions(metric_exprs))
    )
    bucket_spec = Buckets(buckets, "symbol") if buckets else None
    CsvExport(features.sparkSession, path).replace(
        observed_df.drop("copies"), bucket_spec
    )
    metrics = observation.get
    report = ExportReport(
        metrics.pop("row_count"), metrics.pop("removed_copies"), metrics
    )
    log.info("exported features to %s: %s", path, report)
    return report


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature file."""
    return CsvExport(spark, path).read(
        ", ".join(f"{name} {sql_type}" for name, sql_type in FEATURE_COLUMNS.items())
    )


def summarise_feature_file(spark: SparkSession, path: str) -> DataFrame:
    """Summarise the feature file by symbol for a quick completeness and freshness check."""
    aggregates = {
        "row_count": "count(*)",
        "first_date": "min(date)",
        "last_date": "max(date)",
        "mean_close": "avg(close_price)",
        "last_macd": "max_by(macd, date)",
        "last_rsi": "max_by(rsi, date)",
    }
    return summarise(read_features(spark, path), ["symbol"], aggregates)

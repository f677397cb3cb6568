"""Per-symbol time series transformations of the daily feature table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.indicators import (
    SESSION_NUMBER,
    UNBOUNDED_WINDOW,
    ema,
    previous,
)
from tickerlake.functions.sql import explode_records
from tickerlake.operators.reshape import label_matches
from tickerlake.operators.statistics import TOLERANCE

# Inclusive RSI thresholds for the overbought and oversold signals.
OVERBOUGHT_RSI = 70
OVERSOLD_RSI = 30

GROWTH_FACTOR = "1 + return_pct / 100"


def with_macd_signal(features: DataFrame, span: int = 9) -> DataFrame:
    """Add ``signal_line`` (the EMA of MACD, starting at the first feature row) and ``macd_histogram``."""
    return (
        features.selectExpr(
            "*", f"{SESSION_NUMBER} AS _row", f"{previous('macd')} AS _before"
        )
        .selectExpr(
            "* EXCEPT (_row, _before)",
            f"{ema('macd', '_before', '_row', span)} AS signal_line",
        )
        .selectExpr("*", "macd - signal_line AS macd_histogram")
    )


def detect_trading_signals(features: DataFrame) -> DataFrame:
    """Return one row per session and signal: Bollinger band touch, MACD crossover, or overbought/oversold RSI."""
    signal_conditions = {
        "upper_band": f"close_price >= upper_band - {TOLERANCE}",
        "lower_band": f"close_price <= lower_band + {TOLERANCE}",
        "macd_cross_up": f"macd_histogram > {TOLERANCE} AND histogram_before <= {TOLERANCE}",
        "macd_cross_down": f"macd_histogram < -{TOLERANCE} AND histogram_before >= -{TOLERANCE}",
        "overbought": f"rsi >= {OVERBOUGHT_RSI} - {TOLERANCE}",
        "oversold": f"rsi <= {OVERSOLD_RSI} + {TOLERANCE}",
    }
    df = with_macd_signal(features).selectExpr(
        "*", f"{previous('macd_histogram')} AS histogram_before"
    )
    return label_matches(df, signal_conditions, "signal_name").selectExpr(
        "symbol", "date", "signal_name", "close_price"
    )


def cumulative_return(features: DataFrame, initial_value: float = 100.0) -> DataFrame:
    """Compute an investment's value after each session. Null returns yield null and are skipped when compounding."""
    cumulative_window = (
        Window.partitionBy("symbol")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return features.withColumn(
        "growth", F.product(F.expr(GROWTH_FACTOR)).over(cumulative_window)
    ).selectExpr(
        "symbol",
        "date",
        "return_pct",
        f"if(return_pct IS NULL, NULL, {initial_value}D * growth) AS cumulative_return",
    )


def get_latest_sessions(df: DataFrame, count: int) -> DataFrame:
    """Return the latest ``count`` rows for each symbol."""
    recency_rank = "row_number() OVER (PARTITION BY symbol ORDER BY date DESC)"
    return (
        df.selectExpr("*", f"{recency_rank} AS _age")
        .filter(f"_age <= {count}")
        .drop("_age")
    )


def get_head_and_tail(features: DataFrame, count: int = 10) -> DataFrame:
    """Return each symbol's first and last ``count`` rows, with ``side`` and ``row_position`` counted from that end."""
    explode_expr = explode_records(
        [
            {"side": "'head'", "row_position": "_row"},
            {"side": "'tail'", "row_position": "CAST(_rows - _row + 1 AS INT)"},
        ]
    )
    return (
        features.selectExpr(
            "*",
            f"{SESSION_NUMBER} AS _row",
            f"count(*) OVER {UNBOUNDED_WINDOW} AS _rows",
        )
        .selectExpr("symbol", explode_expr, "* EXCEPT (symbol, _row, _rows)")
        .filter(f"row_position <= {count}")
    )

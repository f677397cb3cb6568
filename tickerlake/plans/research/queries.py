"""Research queries over a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tickerlake.operators.reshape import slugify
from tickerlake.plans.research import exploration, features, series, summaries
from tickerlake.plans.research.inputs import export_temp_feature_file, feature_rows
from tickerlake.session import checkpoint_dataframe, new_scratch_path


def _load_symbol_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.compute_symbol_statistics(feature_rows(spark, data_dir))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the technical indicators for every symbol and session, and return the exported rows."""
    return features.read_features(spark, export_temp_feature_file(spark, data_dir))


def macd_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return MACD with its signal line and histogram."""
    df = series.with_macd_signal(feature_rows(spark, data_dir))
    return df.selectExpr("symbol", "date", "macd", "signal_line", "macd_histogram")


def trading_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions with a Bollinger band touch, a MACD crossover, or an overbought or oversold RSI."""
    return series.detect_trading_signals(feature_rows(spark, data_dir))


def series_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten and last ten feature rows for each symbol."""
    head_and_tail = series.get_head_and_tail(feature_rows(spark, data_dir))
    return head_and_tail.selectExpr(
        "symbol", "side", "row_position", "date", "close_price", "return_pct"
    )


def cumulative_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily value of an initial investment of 100 in each symbol."""
    return series.cumulative_return(feature_rows(spark, data_dir))


def close_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moments, quartiles, whiskers and outliers of each symbol's closing prices."""
    return summaries.close_summary(feature_rows(spark, data_dir))


def volatility_box_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of 14-session volatility per symbol and year."""
    return summaries.volatility_box_by_year(feature_rows(spark, data_dir))


def market_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate market-wide quantiles of price, volume, return and volatility by year."""
    return summaries.compute_market_quantiles(feature_rows(spark, data_dir))


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the eight model features."""
    return summaries.feature_correlation(feature_rows(spark, data_dir))


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of each model feature."""
    return summaries.feature_histograms(feature_rows(spark, data_dir))


def risk_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's mean return, mean volatility, return-to-volatility ratio and compounded return."""
    return summaries.risk_return(_load_symbol_statistics(spark, data_dir))


def risk_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each symbol as ideal, speculative, safe or dangerous relative to average risk and return."""
    return summaries.risk_quadrants(_load_symbol_statistics(spark, data_dir))


def volume_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's share of total trading volume."""
    return summaries.volume_share(_load_symbol_statistics(spark, data_dir))


def performance_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all symbols by final investment value and split them into three tiers."""
    return summaries.performance_tiers(_load_symbol_statistics(spark, data_dir))


def exploratory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feature file, run the exploratory analysis on it and return each symbol's scorecard."""
    return exploration.explore(
        spark,
        export_temp_feature_file(spark, data_dir),
        new_scratch_path(spark, "exploration"),
    )

"""Summary statistics of the feature table, per symbol and per feature."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.arithmetic import safe_divide
from tickerlake.functions.sql import alias_expressions
from tickerlake.operators import statistics
from tickerlake.operators.aggregate import with_totals
from tickerlake.operators.ordering import with_position
from tickerlake.plans.research.features import MODEL_FEATURES, model_features
from tickerlake.plans.research.series import GROWTH_FACTOR
from tickerlake.session import ensure_checkpointed

MARKET_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def compute_symbol_statistics(features: DataFrame) -> DataFrame:
    """Compute the per-symbol aggregates used by the risk, volume and performance reports."""
    aggregates = {
        "trading_days": "count(*)",
        "avg_return": "avg(return_pct)",
        "std_return": "stddev_samp(return_pct)",
        "avg_volatility": "avg(volatility_14)",
        "total_volume": "coalesce(sum(volume), 0)",
    }
    growth = F.coalesce(F.product(F.expr(GROWTH_FACTOR)), F.lit(1.0)).alias("growth")
    return features.groupBy("symbol").agg(
        growth, *map(F.expr, alias_expressions(aggregates))
    )


def risk_return(symbols: DataFrame) -> DataFrame:
    """Report mean return, mean volatility, their ratio and compounded return. Values are not annualised."""
    return symbols.selectExpr(
        "symbol",
        "avg_return",
        "avg_volatility",
        "if(avg_volatility > 0, avg_return / avg_volatility, 0) AS sharpe_ratio",
        "(growth - 1) * 100 AS total_return",
        "trading_days",
    )


def risk_quadrants(symbols: DataFrame) -> DataFrame:
    """Assign each symbol a risk/return quadrant relative to the averages across symbols. Ties count as low."""
    moments = ensure_checkpointed(
        symbols.selectExpr("symbol", "avg_return", "std_return")
    )
    return with_totals(
        moments, {"reward": "avg(avg_return)", "risk": "avg(std_return)"}
    ).selectExpr(
        "* EXCEPT (totals)",
        f"{safe_divide('avg_return', 'std_return')} AS sharpe_ratio",
        """CASE WHEN std_return > totals.risk THEN if(avg_return > totals.reward, 'speculative', 'dangerous')
                WHEN std_return <= totals.risk THEN if(avg_return > totals.reward, 'ideal', 'safe')
           END AS quadrant""",
    )


def volume_share(symbols: DataFrame) -> DataFrame:
    """Compute each symbol's volume as a percentage of the market total and as a ratio to the most traded symbol."""
    volumes = ensure_checkpointed(symbols.selectExpr("symbol", "total_volume"))
    totals = {
        "market": "sum(CAST(total_volume AS DECIMAL(20, 0)))",
        "largest": "max(total_volume)",
    }
    return with_totals(volumes, totals).selectExpr(
        "* EXCEPT (totals)",
        f"100 * {safe_divide('total_volume', 'totals.market')} AS volume_pct",
        f"{safe_divide('total_volume', 'totals.largest')} AS ratio_to_largest",
    )


def performance_tiers(symbols: DataFrame) -> DataFrame:
    """Rank symbols by the final value of an investment of 100 and split them into three tiers.

    ``ntile`` is not used because it would assign remainder rows to the top tier first.
    """
    final_values = ensure_checkpointed(
        symbols.selectExpr("symbol", "100 * growth AS final_value")
    )
    ranked = with_position(
        final_values,
        "round(final_value, 6) DESC, symbol",
        "performance_rank",
        count_name="n",
    )
    return ranked.selectExpr(
        "* EXCEPT (n)",
        """CASE WHEN performance_rank <= n DIV 3 THEN 'top'
                WHEN performance_rank <= 2 * n DIV 3 THEN 'mid'
                ELSE 'low' END AS tier""",
    )


def close_summary(features: DataFrame) -> DataFrame:
    """Summarise the distribution of each symbol's closing prices."""
    column_renames = {"value_count": "row_count"} | {
        name: f"{name}_close" for name in ("mean", "std", "min", "median", "max")
    }
    return statistics.box_statistics(
        features, ["symbol"], "close_price"
    ).withColumnsRenamed(column_renames)


def volatility_box_by_year(features: DataFrame) -> DataFrame:
    """Compute box plot statistics of volatility per symbol and year."""
    features_with_year = features.selectExpr("*", "year(date) AS year")
    box_stats = statistics.box_statistics(
        features_with_year, ["symbol", "year"], "volatility_14"
    )
    return box_stats.selectExpr(
        *"symbol year value_count whisker_low q1 median q3 whisker_high outlier_count".split()
    )


def compute_market_quantiles(features: DataFrame) -> DataFrame:
    """Compute approximate market-wide quantiles of price, volume, return and volatility by year."""
    columns = ["close_price", "volume", "return_pct", "volatility_14"]
    features_with_year = features.selectExpr("year(date) AS year", *columns)
    return statistics.approximate_quantiles(
        features_with_year, ["year"], columns, MARKET_QUANTILES
    )


def compute_feature_moments(features: DataFrame) -> list[statistics.Moments]:
    """The pooled ranges and covariances behind the model features' correlations and histograms."""
    return statistics.column_moments(model_features(features), MODEL_FEATURES)


def feature_correlation(
    features: DataFrame, moments: list[statistics.Moments] | None = None
) -> DataFrame:
    """Compute the correlation matrix of the model features across all symbols."""
    return statistics.correlation_matrix(
        model_features(features), MODEL_FEATURES, moments
    )


def feature_histograms(
    features: DataFrame, moments: list[statistics.Moments] | None = None
) -> DataFrame:
    """Compute a histogram of each model feature across all symbols."""
    return statistics.histograms(
        model_features(features), MODEL_FEATURES, moments=moments
    )

"""Exploratory data analysis of a feature file, run as a single job."""

from pyspark.sql import DataFrame, SparkSession

from tickerlake.operators.partitioning import (
    bounded_task_count,
    repartition_by_row_count,
)
from tickerlake.plans.research import summaries
from tickerlake.plans.research.features import MODEL_FEATURES, read_features
from tickerlake.session import (
    checkpoint_dataframe,
    checkpointed_in_buckets,
    run_in_parallel,
)
from tickerlake.sources.stored import StoredTable
from tickerlake.sources.text import CsvExport

FEATURE_REPORTS = {
    "close_summary": summaries.close_summary,
    "volatility_box_by_year": summaries.volatility_box_by_year,
    "feature_correlation": summaries.feature_correlation,
    "feature_histograms": summaries.feature_histograms,
}
# These reports sort each symbol's values to compute exact quartiles. The others only need running aggregates.
BOX_REPORTS = ("close_summary", "volatility_box_by_year")
SYMBOL_REPORTS = {
    "risk_return": summaries.risk_return,
    "risk_quadrants": summaries.risk_quadrants,
    "performance_tiers": summaries.performance_tiers,
    "volume_share": summaries.volume_share,
}
SCORECARD_COLUMNS = {
    "close_summary": ["mean_close", "median_close"],
    "risk_return": ["trading_days", "avg_return", "avg_volatility", "total_return"],
    "risk_quadrants": ["std_return", "quadrant"],
    "performance_tiers": ["performance_rank", "tier"],
    "volume_share": ["volume_pct"],
}


def explore(spark: SparkSession, feature_file: str, output_dir: str) -> DataFrame:
    """Write each report as a table under ``output_dir`` and return one scorecard row per symbol.

    The file is parsed once into a checkpoint that preserves its bucketing and is shared by all reports. The
    scorecard is built from the stored tables so that it is consistent with them.
    """
    features = read_features(spark, feature_file)
    required_columns = {"symbol", "date", "upper_band", "lower_band", *MODEL_FEATURES}
    features = checkpointed_in_buckets(
        features.selectExpr(
            *(name for name in features.columns if name in required_columns)
        )
    )
    # Repartition the per-symbol rows so that symbol reports avoid one task and one small file per bucket.
    symbol_stats = checkpoint_dataframe(
        summaries.compute_symbol_statistics(features).repartition("symbol")
    )
    [row_count] = symbol_stats.selectExpr("coalesce(sum(trading_days), 0)").first()
    partitioned_features = features
    if CsvExport(spark, feature_file).bucket_count("symbol") < (
        bounded_task_count(spark, row_count) or 0
    ):
        partitioned_features = repartition_by_row_count(features, ["symbol"], row_count)
    moments = summaries.compute_feature_moments(features)

    def write_report(name: str) -> tuple[str, DataFrame]:
        if name in SYMBOL_REPORTS:
            report = SYMBOL_REPORTS[name](symbol_stats)
        elif name in BOX_REPORTS:
            report = FEATURE_REPORTS[name](partitioned_features)
        else:
            report = FEATURE_REPORTS[name](features, moments)
        return name, StoredTable(spark, f"{output_dir}/{name}").replace(report)

    stored_reports = dict(
        run_in_parallel(spark, write_report, [*FEATURE_REPORTS, *SYMBOL_REPORTS])
    )
    scorecard, *other_reports = (
        stored_reports[name].selectExpr("symbol", *columns)
        for name, columns in SCORECARD_COLUMNS.items()
    )
    for other_report in other_reports:
        scorecard = scorecard.join(other_report, "symbol")
    return scorecard

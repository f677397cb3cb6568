"""Entry points for the forecasting datasets and jobs, using features built from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tickerlake.plans.forecast import datasets, evaluation, jobs
from tickerlake.plans.research.features import feature_table, model_features
from tickerlake.plans.research.inputs import export_temp_feature_file, feature_rows
from tickerlake.plans.warehouse.bars import build_price_history
from tickerlake.schemas import SEASONAL_PRICES
from tickerlake.session import checkpoint_dataframe, new_scratch_path
from tickerlake.sources.stored import StoredTable


def _load_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_features(feature_rows(spark, data_dir))


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the model features to [0, 1] per symbol and save the bounds for reuse."""
    features = checkpoint_dataframe(_load_model_features(spark, data_dir))
    bounds = StoredTable(spark, new_scratch_path(spark, "bounds")).replace(
        datasets.compute_feature_bounds(features)
    )
    return datasets.min_max_scale(features.join(bounds, "symbol")).selectExpr(
        *features.columns,
        "close_price_min AS close_min",
        "close_price_max AS close_max"
    )


def scaled_features_train_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the model features using bounds from each symbol's training period only."""
    return datasets.scale_by_training_period(_load_model_features(spark, data_dir))


def forecast_sequences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each sample's label, split and input checksums, writing the full arrays to ``output_dir`` if given."""
    samples = datasets.build_sequence_samples(_load_model_features(spark, data_dir))
    if output_dir:
        samples = StoredTable(spark, output_dir).replace(samples)
    return datasets.compute_sequence_checksums(samples)


def forecast_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the naive last-close baseline on each symbol's test set."""
    return evaluation.evaluate_predictions(
        evaluation.predict_naive_baseline(_load_model_features(spark, data_dir))
    )


def forecast_recent_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the naive baseline's errors for the last ten days of each symbol's test set."""
    return evaluation.compute_recent_error(
        evaluation.predict_naive_baseline(_load_model_features(spark, data_dir))
    )


def forecast_next_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feature file, train one model on all symbols and predict every held-out close."""
    return jobs.forecast_from_file(
        spark,
        export_temp_feature_file(spark, data_dir),
        new_scratch_path(spark, "forecast"),
    )


def forecast_next_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then load it to forecast each symbol's next close."""
    features = checkpoint_dataframe(feature_rows(spark, data_dir))
    model_dir = new_scratch_path(spark, "forecast")
    jobs.train_pooled_model(features, model_dir)
    return jobs.score_next_session(features, model_dir)


def forecast_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model per symbol and return its test metrics and grade."""
    return jobs.forecast_per_symbol(
        feature_rows(spark, data_dir), new_scratch_path(spark, "forecast")
    )


def forecast_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the block model, sequence model and naive baseline on each metric."""
    return jobs.compare_models(
        feature_rows(spark, data_dir), new_scratch_path(spark, "forecast")
    )


def forecast_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model with early stopping and return its loss curve."""
    return jobs.train_with_early_stopping(
        feature_rows(spark, data_dir), new_scratch_path(spark, "forecast")
    )


def forecast_seasonal_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model per seasonal note and return its test metrics and grade. Notes have no company profile."""
    note_prices = SEASONAL_PRICES.read(spark, data_dir)
    return jobs.forecast_per_symbol(
        feature_table(build_price_history(note_prices, note_prices)),
        new_scratch_path(spark, "forecast"),
    )

"""Forecasting jobs that write models, predictions or metrics as tables under an output directory."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tickerlake.plans.forecast import evaluation, linear
from tickerlake.plans.forecast.datasets import BOUND_COLUMNS, WINDOW
from tickerlake.plans.forecast.packed import pack, predict_held_out, predict_next
from tickerlake.plans.forecast.training import run_with_early_stopping
from tickerlake.plans.research.features import model_features, read_features
from tickerlake.plans.research.series import get_latest_sessions
from tickerlake.session import checkpoint_dataframe, create_small_dataframe
from tickerlake.sources.stored import StoredTable

LOSS_CURVE_SCHEMA = "epoch int, train_count bigint, validation_count bigint, train_loss double, validation_loss double, is_best boolean"


def _overwrite_table(df: DataFrame, output_dir: str, table_name: str) -> DataFrame:
    return StoredTable(df.sparkSession, f"{output_dir}/{table_name}").replace(df)


def save_model(
    model: linear.LinearModel, packed_df: DataFrame, output_dir: str
) -> None:
    """Save the weights as an extra row in the scaling bounds table, so a single write replaces both."""
    bounds = packed_df.selectExpr("symbol", *BOUND_COLUMNS)
    weights = create_small_dataframe(
        packed_df.sparkSession,
        [(model.design, model.weights)],
        "design string, weights array<double>",
    )
    _overwrite_table(
        bounds.unionByName(weights, allowMissingColumns=True), output_dir, "model"
    )


def load_model(
    spark: SparkSession, model_dir: str
) -> tuple[linear.LinearModel, DataFrame]:
    """Load the model and its scaling bounds from a training job's output directory."""
    model_df = StoredTable(spark, f"{model_dir}/model").read()
    [(design, weights)] = (
        model_df.filter("design IS NOT NULL").selectExpr("design", "weights").collect()
    )
    return linear.LinearModel(design, np.array(weights)), model_df.filter(
        "design IS NULL"
    ).drop("design", "weights")


def train_pooled_model(features: DataFrame, output_dir: str) -> DataFrame:
    """Fit and save one model across all symbols. Returns its test predictions, evaluated lazily."""
    packed_df = checkpoint_dataframe(pack(model_features(features)))
    model = linear.fit_ridge(linear.compute_pooled_moments(packed_df, "sequence"))
    save_model(model, packed_df, output_dir)
    return predict_held_out(packed_df, {"predicted_close": model}).drop("fit_count")


def forecast_from_file(
    spark: SparkSession, feature_file: str, output_dir: str
) -> DataFrame:
    """Train on a feature file, save the model, test predictions and per-symbol metrics, and return the predictions."""
    predictions = _overwrite_table(
        train_pooled_model(read_features(spark, feature_file), output_dir),
        output_dir,
        "predictions",
    )
    _overwrite_table(
        evaluation.evaluate_predictions(predictions), output_dir, "metrics"
    )
    return predictions


def score_next_session(features: DataFrame, model_dir: str) -> DataFrame:
    """Forecast each symbol's next close with a saved model, skipping symbols that have no saved scaling bounds."""
    model, bounds = load_model(features.sparkSession, model_dir)
    return predict_next(
        pack(get_latest_sessions(model_features(features), WINDOW), bounds), model
    )


def forecast_per_symbol(features: DataFrame, output_dir: str) -> DataFrame:
    """Fit one model per symbol, save the test predictions and evaluate each model against the baseline."""
    packed_df = pack(model_features(features)).filter("validation_count > 0")
    predictions = _overwrite_table(
        predict_held_out(packed_df, {"predicted_close": linear.own_model}),
        output_dir,
        "predictions",
    )
    return evaluation.evaluate_against_baseline(predictions, ["symbol"])


def compare_models(features: DataFrame, output_dir: str) -> DataFrame:
    """Fit block and sequence models, save their test predictions and compare both with the baseline."""
    packed_df = checkpoint_dataframe(pack(model_features(features)))
    models = {
        f"{design}_model": linear.fit_ridge(
            linear.compute_pooled_moments(packed_df, design)
        )
        for design in ("block", "sequence")
    }
    predictions = predict_held_out(packed_df, models).withColumnRenamed(
        "previous_close", "last_close"
    )
    return evaluation.compare_forecasters(
        _overwrite_table(predictions, output_dir, "predictions"),
        [*models, "last_close"],
    )


def train_with_early_stopping(features: DataFrame, output_dir: str) -> DataFrame:
    """Train with early stopping, save the model from the best epoch and return the loss curve."""
    packed_df = checkpoint_dataframe(pack(model_features(features)))
    moments = linear.compute_pooled_moments(packed_df, "sequence")
    loss_curve = []
    if moments.train_count:
        run = run_with_early_stopping(linear.iter_conjugate_gradient_epochs(moments))
        save_model(run.best.model, packed_df, output_dir)
        sample_counts = moments.train_count, moments.validation_count
        loss_curve = [
            (
                epoch_number,
                *sample_counts,
                epoch.train_loss,
                epoch.validation_loss,
                epoch is run.best,
            )
            for epoch_number, epoch in enumerate(run.epochs, start=1)
        ]
    return create_small_dataframe(features.sparkSession, loss_curve, LOSS_CURVE_SCHEMA)

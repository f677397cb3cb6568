from itertools import islice, repeat

import numpy as np
import pandas as pd
import pytest

from tests.builders import random_walk, sorted_rows, make_daily_sessions, sorted_values
from tests.comparison import run_sql
from tickerlake.definitions import get_sql_definition
from tickerlake.plans.forecast import datasets, evaluation, jobs, linear, queries
from tickerlake.plans.forecast.packed import SymbolSeries, pack
from tickerlake.plans.forecast.training import Epoch, run_with_early_stopping
from tickerlake.plans.research.features import (
    MODEL_FEATURES,
    export_features,
    feature_table,
    model_features,
)
from tickerlake.session import checkpoint_dataframe
from tickerlake.sources.stored import StoredTable


@pytest.fixture(scope="module")
def waves(spark):
    """Return features for sinusoidal close prices, which a model can learn but the last-close baseline predicts poorly."""
    rng = np.random.default_rng(0)
    closes = {
        f"W{n}": 50 + 10 * np.sin(np.arange(300) * 0.4 + n) + rng.normal(0, 0.1, 300)
        for n in range(8)
    }
    edge_cases = {
        "flat": [3] * 300,
        "no sample": random_walk(70),
        "one sample": random_walk(71),
        "short": random_walk(69),
    }
    return checkpoint_dataframe(
        feature_table(make_daily_sessions(spark, closes | edge_cases))
    )


@pytest.fixture(scope="module")
def samples(waves):
    return (
        datasets.build_sequence_samples(model_features(waves))
        .orderBy("symbol", "date")
        .toArrow()
        .to_pylist()
    )


@pytest.fixture(scope="module")
def market(data_dir):
    """Return all samples from the shared test tables, with each symbol's minimum close and close price range."""
    splits_pdf = run_sql(get_sql_definition("sample_splits"), data_dir).to_pandas()
    closes = splits_pdf.groupby("symbol").actual_close
    return splits_pdf.assign(
        low=closes.transform("min"), span=closes.transform(np.ptp)
    ).query("split != 'input'")


def get_inputs_and_labels(samples, split):
    split_samples = [sample for sample in samples if sample["split"] == split]
    return np.array([sample["inputs"] for sample in split_samples]), np.array(
        [sample["label"] for sample in split_samples]
    )


def test_sequences_contain_fifty_rows_preceding_label(waves, samples):
    rows = np.array(
        [
            row[1:]
            for row in sorted_rows(
                model_features(waves).where("symbol = 'W0'"), "date", *MODEL_FEATURES
            )
        ]
    )
    scaled = (rows - rows.min(axis=0)) / np.ptp(rows, axis=0)
    symbol_samples = [sample for sample in samples if sample["symbol"] == "W0"]
    assert [sample["split"] for sample in symbol_samples] == ["train"] * 165 + [
        "validation"
    ] * 19 + ["test"] * 46
    for start, sample in enumerate(symbol_samples):
        np.testing.assert_allclose(sample["inputs"], scaled[start : start + 50])
        np.testing.assert_allclose(
            sample["blocks"], scaled[start : start + 50].reshape(5, 10, 8)
        )
        assert sample["label"] == pytest.approx(scaled[start + 50, 0])


def test_exported_sequences_match_checksums(spark, smallest_data_dir, tmp_path):
    checksums_df = queries.forecast_sequences(spark, smallest_data_dir, str(tmp_path))
    sample = (
        StoredTable(spark, tmp_path)
        .read()
        .join(checksums_df, ["symbol", "date"])
        .first()
    )
    assert sample.weighted_sum == pytest.approx(
        np.ravel(sample.inputs) @ np.arange(1, 401)
    )
    assert sample.block_5 == pytest.approx(np.mean(sample.blocks[4]))


def test_scale_by_training_period_does_not_clip(spark):
    uptrend_df = model_features(
        feature_table(
            make_daily_sessions(spark, {"A": range(1, 81), "too short": range(1, 71)})
        )
    )
    scaled_df = datasets.scale_by_training_period(uptrend_df)
    assert sorted_values(
        scaled_df.where("NOT in_training"), "close_price"
    ) == pytest.approx([58 / 57, 59 / 57])
    assert set(sorted_rows(scaled_df, "symbol", "rsi")) == {("A", 0)}


def test_metrics_handle_constant_and_zero_closes(table):
    rows = [("flat", 0.1, 0.3)] * 3 + [
        ("fair", 0.0, 1.0),
        ("fair", 4.0, 3.0),
        ("zero", 0.0, 0.0),
    ]
    metrics_df = evaluation.evaluate_predictions(
        table("symbol string, actual_close double, predicted_close double", *rows)
    )
    assert sorted_rows(metrics_df, "symbol", "r2", "mape", "grade") == [
        ("fair", 0.75, 25, "fair"),
        ("flat", None, pytest.approx(200), "needs_tuning"),
        ("zero", None, None, "needs_tuning"),
    ]


@pytest.mark.parametrize("design", linear.FEATURE_TRANSFORMS)
def test_epoch_losses_match_mse_computed_from_samples(
    waves, samples, many_partitions, design
):
    moments = linear.compute_pooled_moments(pack(model_features(waves)), design)
    train = get_inputs_and_labels(samples, "train")
    validation = get_inputs_and_labels(samples, "validation")
    assert (moments.train_count, moments.validation_count) == (
        len(train[1]),
        len(validation[1]),
    )
    epochs = list(islice(linear.iter_conjugate_gradient_epochs(moments), 6))
    for model, *losses in epochs:
        assert losses == pytest.approx(
            [np.mean((model(None, x) - y) ** 2) for x, y in (train, validation)]
        )
    assert (np.diff([epoch.train_loss for epoch in epochs]) < 0).all()


@pytest.mark.parametrize(
    ("losses", "epochs", "best"),
    [([3, 1, *[1] * 50], 17, 1), (range(200, 0, -1), 100, 99)],
)
def test_early_stopping(losses, epochs, best):
    run = run_with_early_stopping(map(Epoch, range(len(losses)), repeat(0), losses))
    assert (len(run.epochs), run.best.model) == (epochs, best)


def test_saves_model_from_best_epoch(spark, waves, samples, tmp_path):
    loss_curve_df = jobs.train_with_early_stopping(waves, str(tmp_path))
    model, _ = jobs.load_model(spark, str(tmp_path))
    inputs, labels = get_inputs_and_labels(samples, "validation")
    loss = np.mean((model(None, inputs) - labels) ** 2)
    assert sorted_values(loss_curve_df.where("is_best"), "validation_loss") == [
        pytest.approx(loss)
    ]
    assert min(sorted_values(loss_curve_df, "validation_loss")) == pytest.approx(loss)


def test_loss_curve_is_empty_without_training_samples(waves, tmp_path):
    assert jobs.train_with_early_stopping(
        waves.where("symbol = 'one sample'"), str(tmp_path)
    ).isEmpty()


def test_held_out_rows_do_not_leak_into_training():
    rows = np.random.default_rng(0).random((150, 8))
    perturbed_rows = np.concatenate([rows[:130], rows[130:] + 5])
    windows = SymbolSeries(rows, 72, 8).windows()
    np.testing.assert_array_equal(
        *(
            linear.own_model(SymbolSeries(r, 72, 8), windows)
            for r in (rows, perturbed_rows)
        )
    )


def test_linear_models_learn_sinusoidal_series(spark, waves, tmp_path):
    comparison_df = jobs.compare_models(waves, str(tmp_path / "pooled")).where(
        "metric = 'rmse' AND symbol LIKE 'W%'"
    )
    assert (
        max(
            sorted_values(
                comparison_df, "greatest(block_model, sequence_model) / last_close"
            )
        )
        < 0.15
    )
    per_symbol_df = jobs.forecast_per_symbol(waves, str(tmp_path / "own"))
    grades = sorted_rows(per_symbol_df, "symbol", "train_count", "test_count", "grade")
    assert grades == [(f"W{n}", 184, 46, "high") for n in range(8)]
    assert max(sorted_values(per_symbol_df, "rmse / baseline_rmse")) < 0.15
    assert StoredTable(spark, tmp_path / "own" / "predictions").read().count() == 8 * 46


def test_saved_model_forecasts_next_session(waves, tmp_path):
    jobs.train_pooled_model(waves, str(tmp_path))
    scores = sorted_rows(
        jobs.score_next_session(waves, str(tmp_path)), "symbol", "predicted_close"
    )
    assert scores[:8] == [
        (f"W{n}", pytest.approx(50 + 10 * np.sin(120 + n), abs=0.5)) for n in range(8)
    ]
    assert [symbol for symbol, _ in scores[8:]] == ["no sample", "one sample"]
    assert scores == sorted_rows(
        jobs.score_next_session(waves, str(tmp_path)), "symbol", "predicted_close"
    )


def test_seasonal_note_forecasts_outperform_last_close_baseline(spark, data_dir):
    metrics_df = queries.forecast_seasonal_notes(spark, data_dir).where(
        "train_count >= 200"
    )
    assert max(sorted_values(metrics_df, "rmse / baseline_rmse")) < 0.5


def test_pooled_forecast_on_market_data(spark, data_dir, market):
    predictions_pdf = queries.forecast_next_close(spark, data_dir).toArrow().to_pandas()
    held_out_pdf = market.query("split == 'test'")
    joined_pdf = held_out_pdf.merge(
        predictions_pdf, on=["symbol", "date", "actual_close", "previous_close"]
    )
    assert (
        len(joined_pdf) == len(held_out_pdf) == len(predictions_pdf)
        and np.isfinite(joined_pdf.predicted_close).all()
    )
    errors_pdf = (
        joined_pdf[["predicted_close", "previous_close"]]
        .sub(joined_pdf.actual_close, axis=0)
        .div(joined_pdf.span, axis=0)
    )
    model_mse, baseline_mse = errors_pdf.pow(2).mean()
    assert baseline_mse != model_mse <= 1.1**2 * baseline_mse


def test_next_session_forecast_on_market_data(spark, data_dir):
    by_symbol = (
        run_sql(get_sql_definition("model_features"), data_dir)
        .to_pandas()
        .sort_values("date")
        .groupby("symbol")
    )
    latest_pdf = by_symbol.last().assign(span=by_symbol.close_price.agg(np.ptp))[
        by_symbol.size() >= 50
    ]
    scores_pdf = (
        queries.forecast_next_session(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index("symbol")
        .sort_index()
    )
    assert scores_pdf.as_of_date.equals(
        latest_pdf.date
    ) and scores_pdf.last_close.equals(latest_pdf.close_price)
    assert (
        (scores_pdf.predicted_close - scores_pdf.last_close).abs()
        <= latest_pdf.span / 5
    ).mean() >= 0.9


def test_per_symbol_forecasts_on_market_data(spark, data_dir, market):
    baseline_pdf = (
        run_sql(get_sql_definition("forecast_baseline_metrics"), data_dir)
        .to_pandas()
        .set_index("symbol")
    )
    counts_pdf = pd.crosstab(market.symbol, market.split)
    metrics_pdf = queries.forecast_per_symbol(spark, data_dir).toArrow().to_pandas()
    assert sorted(metrics_pdf.symbol) == sorted(
        counts_pdf.index[counts_pdf.validation > 0]
    )
    assert (
        metrics_pdf.train_count
        == metrics_pdf.symbol.map(counts_pdf.train + counts_pdf.validation)
    ).all()
    assert (metrics_pdf.test_count == metrics_pdf.symbol.map(counts_pdf.test)).all()
    np.testing.assert_allclose(
        metrics_pdf.baseline_rmse, metrics_pdf.symbol.map(baseline_pdf.rmse)
    )
    assert (
        np.isfinite(metrics_pdf.rmse).all()
        and (metrics_pdf.rmse / metrics_pdf.baseline_rmse).median() < 1.1
    )


def test_model_comparison_on_market_data(spark, data_dir):
    baseline_pdf = (
        run_sql(get_sql_definition("forecast_baseline_metrics"), data_dir)
        .to_pandas()
        .set_index("symbol")
        .sort_index()
    )
    comparison_pdf = (
        queries.forecast_model_comparison(spark, data_dir).toArrow().to_pandas()
    )
    pivoted_pdf = comparison_pdf.pivot(index="symbol", columns="metric")
    np.testing.assert_allclose(
        pivoted_pdf.last_close, baseline_pdf[pivoted_pdf.last_close.columns]
    )
    for metrics_pdf in (pivoted_pdf.block_model, pivoted_pdf.sequence_model):
        assert (metrics_pdf.rmse / baseline_pdf.rmse).median() < 1.1


def test_loss_curve_on_market_data(spark, data_dir, market):
    labels = ((market.actual_close - market.low) / market.span).groupby(market.split)
    train = labels.get_group("train")
    validation = labels.get_group("validation")
    loss_curve = queries.forecast_early_stopping(spark, data_dir).collect()
    [best] = [row for row in loss_curve if row.is_best]
    assert [row.epoch for row in loss_curve] == list(
        range(1, min(best.epoch + 15, 100) + 1)
    )
    assert (best.train_count, best.validation_count) == (len(train), len(validation))
    assert best.validation_loss <= ((validation - train.mean()) ** 2).mean() / 5


def test_forecasts_from_compressed_file_match_forecasts_from_dataframe(
    spark, waves, tmp_path
):
    export_features(waves, str(tmp_path / "file"))
    assert {file.suffix for file in tmp_path.glob("file/*/part-*")} == {".gz"}
    actual_df = jobs.forecast_from_file(
        spark, str(tmp_path / "file"), str(tmp_path / "from file")
    )
    expected_df = jobs.train_pooled_model(waves, str(tmp_path / "from rows"))
    assert sorted_rows(actual_df) == [
        (*row[:-1], pytest.approx(row[-1])) for row in sorted_rows(expected_df)
    ]

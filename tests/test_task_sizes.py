"""Check that larger inputs increase task count rather than task size. All symbols and prices are synthetic."""

import numpy as np
import pytest

from tests.builders import january_timestamp, raw, sorted_rows, sorted_values
from tests.comparison import assert_same_rows
from tickerlake.operators import checks, partitioning
from tickerlake.plans.forecast import jobs, packed
from tickerlake.plans.research import features, inputs
from tickerlake.plans.warehouse.bars import build_price_history
from tickerlake.schemas import BAR_KEY, COMPANY, PRICE_COLUMNS, PRICES
from tickerlake.session import materialise_to_parquet
from tickerlake.sources.stored import StoredTable
from tickerlake.streaming.prices import LatestIndicators

DAYS = 100
HELD_OUT_DAYS = 6


@pytest.fixture(scope="module")
def symbols(spark):
    return 20 * spark.sparkContext.defaultParallelism


@pytest.fixture(scope="module")
def bars(spark, symbols):
    df = spark.range(symbols * DAYS).selectExpr(
        f"concat('S', id DIV {DAYS}) AS symbol",
        f"timestampadd(day, id % {DAYS}, TIMESTAMP_NTZ '2024-01-01') AS date",
        *(f"100 + sin(id) AS {name}" for name in PRICE_COLUMNS),
        "id AS volume",
        "date AS load_timestamp",
    )
    return materialise_to_parquet(df)


@pytest.fixture(autouse=True)
def ten_symbols_per_task(monkeypatch, configure):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 10 * DAYS)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def largest(df, group_expr="spark_partition_id()"):
    """Return the maximum row count per partition or file, as identified by `group_expr`."""
    return max(
        sorted_values(
            df.selectExpr(f"{group_expr} AS place").groupBy("place").count(), "count"
        )
    )


def test_large_bar_batch_is_aggregated_with_bounded_task_size(
    spark, bars, symbols, tmp_path, monkeypatch
):
    monkeypatch.setattr("tickerlake.sources.stored._MAX_LISTED_KEYS", 5)
    state = LatestIndicators(spark, str(tmp_path))
    state.apply(bars)
    assert sorted_values(state.read(), "bar_count") == [DAYS] * symbols
    january_df = spark.read.parquet(*state.months.versions()).filter("month = 202401")
    assert largest(january_df, "input_file_name()") <= 25


def test_per_symbol_forecast_limits_symbols_per_task(spark, bars, symbols, tmp_path):
    metrics_df = jobs.forecast_per_symbol(
        features.feature_table(build_price_history(bars, bars)), str(tmp_path)
    )
    assert sorted_values(metrics_df, "test_count") == [HELD_OUT_DAYS] * symbols
    assert (
        largest(
            StoredTable(spark, tmp_path / "predictions").read(), "input_file_name()"
        )
        <= 25 * HELD_OUT_DAYS
    )


def test_feature_export_has_bounded_task_size(spark, bars, symbols, tmp_path):
    report = features.export_features(
        features.feature_table(build_price_history(bars, bars)), str(tmp_path)
    )
    rows_per_symbol = DAYS - features.WARM_UP_SESSIONS
    assert report.row_count == symbols * rows_per_symbol
    assert (
        largest(spark.read.csv(f"{tmp_path}/*", header=True), "input_file_name()")
        <= 25 * rows_per_symbol
    )


def test_duplicate_key_check_has_bounded_task_size(bars, symbols):
    duplicates_df = checks.repeated_keys(
        bars.union(bars), BAR_KEY, {"loads": "count(DISTINCT load_timestamp)"}
    )
    assert sorted_rows(duplicates_df, "n_records", "loads") == [(2, 1)] * symbols * DAYS
    assert largest(duplicates_df) <= partitioning.ROWS_PER_TASK


def test_model_comparison_limits_symbols_per_task(spark, bars, symbols, tmp_path):
    comparison_df = jobs.compare_models(
        features.feature_table(build_price_history(bars, bars)), str(tmp_path)
    )
    assert comparison_df.count() == 5 * symbols
    assert (
        largest(
            StoredTable(spark, tmp_path / "predictions").read(), "input_file_name()"
        )
        <= 25 * HELD_OUT_DAYS
    )


def test_forecast_from_file_reuses_partitioning_and_has_bounded_task_size(
    spark, bars, symbols, tmp_path
):
    base_dir = str(tmp_path)
    bars.write.parquet(PRICES.path(base_dir))
    raw(spark, COMPANY, "symbol", *((f"S{i}",) for i in range(symbols))).write.parquet(
        COMPANY.path(base_dir)
    )
    feature_path = inputs.export_temp_feature_file(spark, base_dir)
    series_df = packed.pack(
        features.model_features(features.read_features(spark, feature_path))
    )
    assert "Exchange" not in series_df._jdf.queryExecution().executedPlan().toString()

    predictions_df = jobs.forecast_from_file(
        spark, feature_path, f"{base_dir}/from_file"
    )
    assert largest(predictions_df, "input_file_name()") <= 25 * HELD_OUT_DAYS
    assert_same_rows(
        predictions_df,
        jobs.train_pooled_model(
            inputs.feature_rows(spark, base_dir), f"{base_dir}/direct"
        ),
    )


def test_sum_over_partitions_maps_each_partition_and_combines_before_shuffle(
    spark, shuffled_bytes
):
    num_cores = spark.sparkContext.defaultParallelism
    vector_size = 20_000
    one_symbol_per_partition_df = spark.range(
        5 * num_cores, numPartitions=5 * num_cores
    ).selectExpr(
        "array_repeat(0D, 8) AS features", "id AS train_count", "0L AS validation_count"
    )

    def scale_noise_by_squared_count(partition_series):
        return (
            np.random.default_rng(0).random(vector_size)
            * len(list(partition_series)) ** 2
        )

    sums = []
    shuffle_size = shuffled_bytes(
        lambda: sums.append(
            packed.sum_over_partitions(
                one_symbol_per_partition_df, scale_noise_by_squared_count
            )
        )
    )
    assert np.allclose(
        sums[0], 5 * num_cores * np.random.default_rng(0).random(vector_size)
    )
    assert shuffle_size < 2 * num_cores * 8 * vector_size

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import random_walk, sorted_rows, make_daily_sessions, sorted_values
from tests.comparison import assert_same_rows, run_sql
from tickerlake.definitions import get_sql_definition
from tickerlake.functions import indicators
from tickerlake.plans.research import exploration, features, queries, series, summaries
from tickerlake.session import checkpoint_dataframe, ensure_checkpointed
from tickerlake.sources.stored import StoredTable


def with_ema(df, span, **options):
    prev_close = indicators.previous("close_price")
    numbered_df = df.selectExpr(
        "*", f"{indicators.SESSION_NUMBER} AS n", f"{prev_close} AS before"
    )
    return numbered_df.selectExpr(
        "n", indicators.ema("close_price", "before", "n", span, **options)
    )


@pytest.mark.parametrize("span", [3, 9, 26, 200])
def test_ema_matches_pandas_over_full_calendar(spark, span):
    closes = random_walk(11_323)
    closes[[0, 2063, 2064, 6000]] = 1e6, 0, -50, 1e5
    expected = pd.Series(closes).ewm(span=span, adjust=False).mean()
    actual = [
        value
        for _, value in sorted_rows(
            with_ema(make_daily_sessions(spark, {"A": closes}), span)
        )
    ]
    np.testing.assert_allclose(actual, expected, rtol=1e-12)


def test_ema_raises_when_series_exceeds_max_rows(spark):
    with pytest.raises(Exception, match="over 10 rows"):
        with_ema(
            make_daily_sessions(spark, {"A": random_walk(500)}), 2, max_rows=10
        ).collect()


def test_sma_is_null_for_incomplete_windows(spark):
    df = make_daily_sessions(spark, {"A": [1, 2, 3, 0, 5, 6, 7]})
    averages = sorted_rows(df, "date", indicators.sma("nullif(close_price, 0)", 3))
    assert [value for _, value in averages] == [None, None, 2, None, None, None, 6]


def test_indicators_on_monotonic_flat_and_short_series(spark):
    closes = {
        "down": range(21, 0, -1),
        "flat": [19.81] * 21,
        "short": range(20),
        "up": range(1, 22),
    }
    features_df = features.feature_table(make_daily_sessions(spark, closes))
    assert sorted_rows(features_df, "symbol", "rsi", "atr") == [
        ("down", 0, 2),
        ("flat", None, 2),
        ("up", 100, 2),
    ]
    flat_df = features_df.where("symbol = 'flat'")
    assert sorted_rows(flat_df, "macd", "volatility_14") == [(0, 0)]
    assert sorted_values(series.detect_trading_signals(flat_df), "signal_name") == [
        "lower_band",
        "upper_band",
    ]


def test_cumulative_return_does_not_recover_after_zero_close(spark):
    features_df = features.feature_table(
        make_daily_sessions(spark, {"A": [*[1] * 20, 2, 0, 4, 8]})
    )
    returns = sorted_rows(
        series.cumulative_return(features_df), "date", "cumulative_return"
    )
    assert [value for _, value in returns] == [200, 0, None, 0]


def test_performance_tiers_handle_ties_and_uneven_split(table, many_partitions):
    tied_pairs_df = table(
        "symbol string, growth double", *((f"S{n:02}", -(n // 2)) for n in range(20))
    )
    tiers_df = summaries.performance_tiers(tied_pairs_df)
    assert sorted_rows(tiers_df, "symbol", "performance_rank", "tier") == [
        (f"S{n:02}", n + 1, tier)
        for n, tier in enumerate(["top"] * 6 + ["mid"] * 7 + ["low"] * 7)
    ]


def test_risk_quadrants_classify_ties_as_low(table):
    symbol_stats = [
        ("dangerous", 1, 3),
        ("ideal", 3, 0),
        ("safe", 2, 2),
        ("speculative", 3, 3),
        (None, 1, None),
    ]
    quadrants_df = summaries.risk_quadrants(
        table("symbol string, avg_return double, std_return double", *symbol_stats)
    )
    assert all(
        expected == quadrant
        for expected, quadrant in sorted_rows(quadrants_df, "symbol", "quadrant")
    )


def test_export_reports_missing_values_and_removes_duplicates(spark, tmp_path):
    features_df = features.feature_table(
        make_daily_sessions(spark, {"": random_walk(25), "flat": [3] * 22})
    )
    report = features.export_features(
        features_df.union(features_df.where("symbol = 'flat'")), str(tmp_path / "file")
    )
    assert (report.row_count, report.removed_copies) == (7, 2)
    assert report.missing == dict.fromkeys(features_df.columns, 0) | {"rsi": 2}
    assert sorted_rows(
        features.read_features(spark, str(tmp_path / "file"))
    ) == sorted_rows(features_df)


def test_exploration_writes_every_report(spark, tmp_path):
    features_df = features.feature_table(
        make_daily_sessions(spark, {f"S{n}": random_walk(40, n) for n in range(3)})
    )
    features.export_features(features_df, str(tmp_path / "file"))
    assert (
        exploration.explore(
            spark, str(tmp_path / "file"), str(tmp_path / "out")
        ).count()
        == 3
    )
    for name, build_report in exploration.FEATURE_REPORTS.items():
        assert_same_rows(
            StoredTable(spark, tmp_path / "out" / name).read(),
            build_report(features_df),
        )
    for name, build_report in exploration.SYMBOL_REPORTS.items():
        assert_same_rows(
            StoredTable(spark, tmp_path / "out" / name).read(),
            build_report(summaries.compute_symbol_statistics(features_df)),
        )


def test_market_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    reference_pdf = run_sql(get_sql_definition("feature_table"), data_dir).to_pandas(
        date_as_object=False
    )
    results = queries.market_quantiles_approx(spark, data_dir).collect()
    assert len(results) == 4 * reference_pdf.date.dt.year.nunique()
    for row in results:
        values = reference_pdf.loc[
            reference_pdf.date.dt.year == row.year, row.feature
        ].dropna()
        assert row.value_count == len(values)
        for name, probability in summaries.MARKET_QUANTILES.items():
            assert (values < row[name] - 1e-9).sum() <= (probability + 0.001) * len(
                values
            ) + 1
            assert (values <= row[name] + 1e-9).sum() >= (probability - 0.001) * len(
                values
            ) - 1


def test_quartile_task_size_is_bounded_for_large_feature_file(
    spark, tmp_path, monkeypatch
):
    num_symbols = 20 * spark.sparkContext.defaultParallelism
    num_days = 10
    monkeypatch.setattr(
        "tickerlake.operators.partitioning.ROWS_PER_TASK", 10 * num_days
    )
    # Synthetic data: every feature value equals its day index.
    feature_exprs = [
        f"CAST(id % {num_days} AS {dtype}) AS {name}"
        for name, dtype in features.FEATURE_COLUMNS.items()
    ][2:]
    df = spark.range(num_symbols * num_days).selectExpr(
        f"concat('S', id DIV {num_days}) AS symbol",
        f"DATE '2024-01-01' + CAST(id % {num_days} AS INT) AS date",
        *feature_exprs,
    )
    features.export_features(df, f"{tmp_path}/features")
    scorecard_df = exploration.explore(spark, f"{tmp_path}/features", str(tmp_path))
    assert [row.median_close for row in scorecard_df.collect()] == [4.5] * num_symbols
    for name in ("close_summary", "volatility_box_by_year"):
        files_df = spark.read.parquet(f"{tmp_path}/{name}/*").selectExpr(
            "input_file_name() AS file"
        )
        assert (
            max(
                row_count for _, row_count in files_df.groupBy("file").count().collect()
            )
            <= 25
        )


def make_random_features(spark, num_symbols, num_days):
    """Build a synthetic feature DataFrame with pseudo-random values."""
    column_types = list(features.FEATURE_COLUMNS.items())[2:]
    feature_exprs = (
        f"CAST(hash(id, '{name}') / 1e9 AS {dtype}) AS {name}"
        for name, dtype in column_types
    )
    return spark.range(num_symbols * num_days).selectExpr(
        f"concat('S', id DIV {num_days}) AS symbol",
        f"DATE '2024-01-01' + CAST(id % {num_days} AS INT) AS date",
        *feature_exprs,
    )


def test_exploration_of_bucketed_file_avoids_full_shuffle_and_extra_checkpoints(
    spark, tmp_path, monkeypatch, shuffled_bytes
):
    num_buckets = 2 * spark.sparkContext.defaultParallelism
    num_days = 5000
    monkeypatch.setattr("tickerlake.operators.partitioning.ROWS_PER_TASK", num_days)
    features_df = make_random_features(spark, num_buckets - 1, num_days)
    row_count = (num_buckets - 1) * num_days
    features.export_features(
        features_df.repartition(num_buckets, "symbol"),
        f"{tmp_path}/features",
        num_buckets,
    )
    checkpoints = []
    original_checkpoint = type(features_df).checkpoint

    def checkpoint_spy(df):
        checkpoints.append(checkpointed_df := original_checkpoint(df))
        return checkpointed_df

    monkeypatch.setattr(type(features_df), "checkpoint", checkpoint_spy)
    shuffle_size = shuffled_bytes(
        lambda: exploration.explore(spark, f"{tmp_path}/features", str(tmp_path))
    )
    assert shuffle_size < 4 * row_count
    assert [checkpointed_df.count() for checkpointed_df in checkpoints].count(
        row_count
    ) == 1
    assert (
        spark.conf.get("spark.sql.sources.bucketing.autoBucketedScan.enabled") == "true"
    )


def test_exploration_computes_ranges_and_covariances_in_one_pass(
    spark, tmp_path, monkeypatch
):
    report = features.export_features(
        make_random_features(spark, 3, 10), f"{tmp_path}/features"
    )
    rows_read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count_row(_):
        rows_read.add(1)
        return True

    monkeypatch.setattr(
        exploration,
        "checkpointed_in_buckets",
        lambda df: checkpoint_dataframe(df).where(count_row("date")),
    )
    exploration.explore(spark, f"{tmp_path}/features", str(tmp_path))
    expected_scans = [
        "symbol statistics",
        *exploration.BOX_REPORTS,
        "ranges and covariances",
        "bin counts",
    ]
    assert rows_read.value == len(expected_scans) * report.row_count


@pytest.mark.parametrize(
    "rsi",
    ["rsi", "7D", "if(rsi > 0, rsi, NULL)", "if(rsi > 0, rsi, double('NaN'))", "NULL"],
)
def test_precomputed_moments_give_same_histograms_for_constant_missing_and_duplicate_values(
    spark, rsi
):
    base_df = make_random_features(spark, 2, 10).withColumn("rsi", F.expr(rsi))
    duplicated_df = checkpoint_dataframe(base_df.union(base_df).coalesce(2))
    histograms_df = summaries.feature_histograms(
        duplicated_df, summaries.compute_feature_moments(duplicated_df)
    )
    assert sorted_rows(histograms_df) == sorted_rows(
        summaries.feature_histograms(duplicated_df)
    )


def test_quartile_task_size_is_bounded_for_oversized_buckets(
    spark, tmp_path, monkeypatch
):
    num_symbols = 20 * spark.sparkContext.defaultParallelism
    num_days = 10
    monkeypatch.setattr(
        "tickerlake.operators.partitioning.ROWS_PER_TASK", 10 * num_days
    )
    features.export_features(
        make_random_features(spark, num_symbols, num_days),
        f"{tmp_path}/features",
        buckets=2,
    )
    exploration.explore(spark, f"{tmp_path}/features", str(tmp_path))
    for name in exploration.BOX_REPORTS:
        files_df = spark.read.parquet(f"{tmp_path}/{name}/*").selectExpr(
            "input_file_name() AS file"
        )
        assert max(sorted_values(files_df.groupBy("file").count(), "count")) <= 25


def test_ensure_checkpointed_skips_only_deterministic_selections_from_checkpoint(spark):
    checkpointed_df = checkpoint_dataframe(spark.range(10))
    selected_df = checkpointed_df.where("id > 2").selectExpr("id + 1 AS id")
    assert ensure_checkpointed(selected_df) is selected_df
    for df in (
        spark.range(10),
        checkpointed_df.distinct(),
        checkpointed_df.selectExpr("rand() AS x").where("x > 0"),
    ):
        assert ensure_checkpointed(df) is not df

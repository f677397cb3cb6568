"""Tests for the physical plans the jobs rely on at scale, with broadcast joins disabled to simulate large tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.builders import january_timestamp, raw, sorted_rows
from tickerlake.operators.checks import find_orphans
from tickerlake.operators.joins import join_as_of
from tickerlake.plans.forecast import queries as forecast
from tickerlake.plans.forecast.datasets import build_sequence_samples
from tickerlake.plans.research import queries as research
from tickerlake.plans.research.features import MODEL_FEATURES
from tickerlake.plans.research.inputs import feature_rows
from tickerlake.plans.warehouse import build, dimensions
from tickerlake.plans.warehouse.bars import daily_bars
from tickerlake.schemas import COMPANY, PRICES, RAW_TABLES
from tickerlake.sources.catalog import Warehouse


@pytest.fixture(autouse=True)
def large_tables(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )


def get_executed_plan(df, run=False):
    if run:
        df.toArrow()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def skewed_prices(spark):
    """Return price bars where one symbol accounts for a third of the rows."""
    return spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 'HOT', CAST(id % 1000 AS STRING)) AS symbol",
        "timestampadd(day, id % 700, TIMESTAMP_NTZ '2024-01-01') AS date",
        *(
            f"CAST(hash(id) AS {PRICES.columns[name]}) AS {name}"
            for name in list(PRICES.columns)[2:-1]
        ),
        "date AS load_timestamp",
    )


def test_raw_prices_are_deduplicated_by_date_before_grouping_by_symbol(spark, data_dir):
    plan_above_scan = get_executed_plan(feature_rows(spark, data_dir)).partition(
        "raw_prices"
    )[0]
    first_shuffle, _, pre_shuffle_plan = plan_above_scan.rpartition("Exchange")[
        2
    ].partition("\n")
    assert re.search(r"hashpartitioning\(symbol#\d+, date#\d+", first_shuffle)
    assert re.search(r"WindowGroupLimit .* Partial", pre_shuffle_plan)


@pytest.mark.parametrize(
    "query",
    [
        feature_rows,
        research.trading_signals,
        research.close_summary,
        forecast.forecast_sequences,
    ],
)
def test_series_jobs_run_in_jvm_without_extra_shuffles(spark, data_dir, query):
    plan = get_executed_plan(query(spark, data_dir))
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian|SinglePartition", plan
    )
    # Expect three shuffles: prices by symbol and date, prices by symbol, and the list of known symbols.
    assert plan.count("Exchange") == 3


def test_unused_indicators_and_columns_are_pruned(spark, data_dir):
    plan = get_executed_plan(research.cumulative_return(spark, data_dir))
    assert "stddev" not in plan and "POWER" not in plan
    assert (
        "struct<symbol:string,date:timestamp_ntz,close_price:double,load_timestamp:timestamp_ntz>"
        in plan
    )
    assert "ReadSchema: struct<symbol:string>" in plan


def test_find_orphans_uses_skew_join_for_hot_key(spark, data_dir, skewed_prices):
    orphans_df = find_orphans(
        skewed_prices, "symbol", COMPANY.read(spark, data_dir), "symbol"
    )
    assert "SortMergeJoin(skew=true)" in get_executed_plan(orphans_df, run=True)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written during a test."""
    plans = []
    original_init = DataFrameWriter.__init__

    def record_plan(writer, df):
        plans.append(get_executed_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", record_plan)
    return plans


def test_as_of_join_does_not_broadcast_versions_exploded_by_year(table, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    version = ("A", 1, dimensions.BEGINNING_OF_TIME, dimensions.END_OF_TIME)
    versions_df = table(
        "symbol string, version int, valid_from timestamp_ntz, valid_to timestamp_ntz",
        version,
    )
    joined_df = join_as_of(
        table("symbol string, day date", ("A", january_timestamp(1).date())),
        versions_df,
        ["symbol"],
        "day",
        "end",
    )
    assert "Broadcast" not in get_executed_plan(joined_df, run=True)
    assert sorted_rows(joined_df) == [("A", january_timestamp(1).date(), 1)]


def test_prices_are_rounded_before_shuffle(skewed_prices):
    post_shuffle_plan, _, pre_shuffle_plan = get_executed_plan(
        daily_bars(skewed_prices)
    ).partition("Exchange")
    assert "rint(" in pre_shuffle_plan and "rint(" not in post_shuffle_plan


def test_sequence_samples_avoid_windowed_collect_list(skewed_prices):
    features_df = skewed_prices.selectExpr(
        "symbol", "date", *(f"close_price AS {name}" for name in MODEL_FEATURES)
    )
    window_nodes = [
        line
        for line in get_executed_plan(build_sequence_samples(features_df)).splitlines()
        if "Window [" in line
    ]
    assert window_nodes and not any("collect_list" in line for line in window_nodes)


@pytest.fixture(scope="module")
def core_layer(spark):
    """Return a warehouse with one synthetic company, built through the core layer's fact tables."""
    warehouse = Warehouse.scratch(spark)
    for source in RAW_TABLES:
        warehouse.publish_table(
            "raw", source.name, raw(spark, source, "symbol", ("A",))
        )
    build.build_warehouse(warehouse, january_timestamp(9), "core")
    return warehouse


@pytest.mark.parametrize("layer", ["marts", "audit"])
def test_downstream_layers_do_not_broadcast_companies_or_bars(
    spark, configure, written_plans, core_layer, layer
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    build.build_warehouse(core_layer, january_timestamp(9), layer)
    assert any("Join" in plan for plan in written_plans)
    assert not any("Broadcast" in plan for plan in written_plans)

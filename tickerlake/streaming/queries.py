"""Streaming queries that each process one source table's files into empty scratch tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickerlake import schemas
from tickerlake.defaults import RUN_TIME
from tickerlake.functions.sql import literal
from tickerlake.operators.reshape import union_all
from tickerlake.plans.warehouse.dimensions import select_version_overview
from tickerlake.session import new_scratch_path
from tickerlake.sources.filesystem import require_path_exists
from tickerlake.streaming import fundamentals, prices
from tickerlake.streaming.landing import Landing


def _create_landing_zone(
    spark: SparkSession, data_dir: str, table: schemas.Table
) -> Landing:
    require_path_exists(spark, table.path(data_dir))
    # Use a glob pattern so the source can be either a single file or a directory.
    return Landing(
        f"{data_dir}/{{{table.name}.parquet}}",
        new_scratch_path(spark, "stream-progress"),
    )


def stream_price_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the price stream and return the latest load of each bar."""
    return prices.stream_prices(
        spark,
        _create_landing_zone(spark, data_dir, schemas.PRICES),
        new_scratch_path(spark, "prices"),
    )


def stream_latest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the indicator stream and return each symbol's latest moving averages and MACD."""
    landing = _create_landing_zone(spark, data_dir, schemas.PRICES)
    return prices.stream_indicators(
        spark, landing, new_scratch_path(spark, "indicators")
    )


def stream_company_scd2(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the company history stream and return an overview of its SCD Type 2 versions."""
    landing = _create_landing_zone(spark, data_dir, schemas.COMPANY)
    history_df = fundamentals.stream_company_history(
        spark, landing, new_scratch_path(spark, "history"), run_time
    )
    return select_version_overview(history_df)

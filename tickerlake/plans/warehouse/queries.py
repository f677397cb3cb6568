"""Standalone queries that build each relation in a scratch warehouse from a directory of raw tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickerlake import schemas
from tickerlake.defaults import RUN_TIME
from tickerlake.functions.sql import alias_expressions
from tickerlake.plans.warehouse import bars, build, dimensions, staging
from tickerlake.session import checkpoint_dataframe, materialise_to_parquet
from tickerlake.sources.catalog import Warehouse


def _publish_staging_view(
    spark: SparkSession, data_dir: str, view: staging.StagingView, run_time: datetime
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    build.register_raw_tables(warehouse, data_dir, [view.source])
    return view.publish(warehouse, run_time)


def _load_dim_company(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    return dimensions.dim_company(
        dimensions.build_company_history(
            schemas.COMPANY.read(spark, data_dir), run_time
        )
    )


def _load_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars.daily_bars(schemas.PRICES.read(spark, data_dir))


def stg_stock_price(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Stage raw price bars with a surrogate key, a trimmed symbol and fixed-point prices."""
    return _publish_staging_view(spark, data_dir, staging.STOCK_PRICE, run_time)


def stg_company_information(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Stage raw company profiles with a surrogate key, trimmed strings and 'Unknown' for missing attributes."""
    return _publish_staging_view(spark, data_dir, staging.COMPANY_INFORMATION, run_time)


def stg_earnings(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Stage raw earnings reports with a surrogate key, trimmed strings and parsed dates."""
    return _publish_staging_view(spark, data_dir, staging.EARNINGS, run_time)


def stg_balance_sheet(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Stage raw balance sheets with a surrogate key, trimmed strings and the period end cast to a date."""
    return _publish_staging_view(spark, data_dir, staging.BALANCE_SHEET, run_time)


def stg_cash_flow(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Stage raw cash flow statements with a surrogate key, trimmed strings and the period end cast to a date."""
    return _publish_staging_view(spark, data_dir, staging.CASH_FLOW, run_time)


def stg_income_statement(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Stage raw income statements with a surrogate key, trimmed strings and the period end cast to a date."""
    return _publish_staging_view(spark, data_dir, staging.INCOME_STATEMENT, run_time)


def company_snapshot_scd2(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Write the SCD2 history of the company profiles and return an overview of its versions."""
    table = Warehouse.scratch(spark).stored("core", build.HISTORY_TABLE)
    history_df = dimensions.update_company_history(
        table, schemas.COMPANY.read(spark, data_dir), run_time
    )
    return dimensions.select_version_overview(history_df)


def dim_company(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Publish the company dimension. Validity bounds are returned as strings, as year 9999 overflows in pandas."""
    published_df = Warehouse.scratch(spark).publish_table(
        "core", "dim_company", _load_dim_company(spark, data_dir, run_time)
    )
    columns = {name: name for name in published_df.columns}
    for bound in ("valid_from", "valid_to"):
        string_expr = f"CAST({bound} AS STRING)"
        columns[bound] = (
            f"left({string_expr}, 19) || '.' || rpad(substring({string_expr}, 21), 6, '0')"
        )
    return published_df.selectExpr(*alias_expressions(columns))


def fact_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one market cap per company version and day. Rows missing either key are published for review."""
    raw_market_cap_df = schemas.MARKET_CAP.read(spark, data_dir)
    return build.build_market_cap(
        Warehouse.scratch(spark), raw_market_cap_df, _load_dim_company(spark, data_dir)
    )


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned price bar per known company and day."""
    return bars.build_price_history(
        schemas.PRICES.read(spark, data_dir), schemas.COMPANY.read(spark, data_dir)
    )


def warehouse_build(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build and test the whole warehouse, and return the row count of each relation."""
    warehouse = Warehouse.scratch(spark)
    build.register_raw_tables(warehouse, data_dir)
    build.build_warehouse(warehouse, run_time)
    return build.list_published_relations(warehouse)

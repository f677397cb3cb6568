"""Reporting queries over a directory of raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickerlake import schemas
from tickerlake.defaults import HISTORY_FLOOR, RUN_TIME
from tickerlake.functions.arithmetic import safe_add, safe_divide, safe_subtract
from tickerlake.functions.geo import great_circle_distance
from tickerlake.functions.sql import alias_expressions
from tickerlake.functions.urls import url_host, url_parameter, url_path
from tickerlake.operators import reshape, statistics
from tickerlake.operators.aggregate import summarise
from tickerlake.operators.dedupe import deduplicate_by_latest_load
from tickerlake.plans.warehouse.build import register_raw_tables
from tickerlake.plans.warehouse.dimensions import dim_date
from tickerlake.plans.warehouse.queries import price_history
from tickerlake.sources.catalog import Warehouse

EXCLUDED_PROFILE_COLUMNS = ("description", "phone", "image", "default_image")
REQUIRED_PROFILE_COLUMNS = [
    "symbol",
    "company_name",
    "sector",
    "industry",
    "market_cap",
]
REPORT_TIMES = ("pre-market", "post-market")
DEBT_MEASURES = ("short_term_debt", "long_term_debt", "capital_lease_obligations")
RATIO_MEASURES = {
    schemas.BALANCE_SHEET: (
        *DEBT_MEASURES,
        "total_current_assets",
        "total_current_liabilities",
        "total_shareholder_equity",
    ),
    schemas.CASH_FLOW: ("operating_cashflow", "capital_expenditures"),
    schemas.INCOME_STATEMENT: ("net_income", "total_revenue"),
}


def _read_latest_records(
    spark: SparkSession, data_dir: str, table: schemas.Table
) -> DataFrame:
    return deduplicate_by_latest_load(table.read(spark, data_dir), table.key)


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension row for each trading day, with its symbol count and total volume."""
    aggregates = {
        "symbol_count": "count(*)",
        "total_volume": "sum(CAST(volume AS DECIMAL(20, 0)))",
    }
    daily_activity = summarise(price_history(spark, data_dir), ["date"], aggregates)
    calendar = dim_date(spark)
    return calendar.join(
        daily_activity, calendar.full_date == daily_activity.date
    ).drop("date")


def earnings_timing_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each symbol's report count and total earnings surprise by report time (pre-market or post-market)."""
    counts = reshape.pivot_aggregates("report_time", REPORT_TIMES)
    surprises = reshape.pivot_aggregates(
        "report_time", REPORT_TIMES, then="surprise", prefix="surprise_"
    )
    rounded_surprises = {
        name: f"round({total}, 6)" for name, total in surprises.items()
    }
    return summarise(
        _read_latest_records(spark, data_dir, schemas.EARNINGS),
        ["symbol"],
        counts | rounded_surprises,
    )


def surprise_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count earnings reports per five-point surprise bucket from -50% to 50%, plus underflow and overflow buckets."""
    buckets = statistics.bucket_counts(
        _read_latest_records(spark, data_dir, schemas.EARNINGS),
        "surprise_percentage",
        -50,
        50,
        20,
    )
    return buckets.withColumnRenamed("row_count", "report_count")


def industry_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct industries in the raw profiles, most frequent first."""
    return statistics.value_frequencies(
        schemas.COMPANY.read(spark, data_dir), "industry"
    )


def union_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the key metrics of all four report tables, tagging each row with its source table."""
    value_columns = "reported_currency reported_eps total_assets operating_cashflow total_revenue net_income".split()
    columns = [*schemas.REPORT_KEY, *value_columns, "load_timestamp"]
    reports = reshape.union_relations(
        schemas.read_tables(spark, data_dir, schemas.REPORT_TABLES),
        include=columns,
        column_types={"fiscal_date_ending": "date"},
    )
    return reports.selectExpr("source_relation", *columns)


def load_log_by_pattern(
    spark: SparkSession, data_dir: str, pattern: str = "RAW%", exclude: str = "%MARKET%"
) -> DataFrame:
    """Count rows and distinct symbols per load for catalog tables that match ``pattern`` but not ``exclude``."""
    warehouse = Warehouse.scratch(spark)
    register_raw_tables(
        warehouse, data_dir, [schemas.TICKERS, *schemas.RAW_TABLES, schemas.MARKET_CAP]
    )
    df = warehouse.read_matching(
        "raw", pattern, exclude, include=["symbol", "load_timestamp"]
    )
    aggregates = {"row_count": "count(*)", "symbol_count": "count(DISTINCT symbol)"}
    load_log = summarise(df, ["source_table", "load_timestamp"], aggregates)
    return load_log.withColumnRenamed("source_table", "source_relation")


def unpivot_balance_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the raw balance sheets to one row per balance sheet and measure."""
    balance_sheets = schemas.BALANCE_SHEET.read(spark, data_dir)
    return reshape.unpivot(
        balance_sheets,
        keep=[*schemas.REPORT_KEY, "load_timestamp"],
        remove=["reported_currency"],
    )


def clean_profile_export(
    spark: SparkSession,
    data_dir: str,
    exclude: tuple[str, ...] = EXCLUDED_PROFILE_COLUMNS,
) -> DataFrame:
    """Return each company's latest profile without the ``exclude`` columns.

    Empty strings are converted to null, and profiles missing a required value are dropped.
    """
    profiles = reshape.select_except(
        _read_latest_records(spark, data_dir, schemas.COMPANY), exclude
    )
    return reshape.empty_text_to_null(profiles).dropna(subset=REQUIRED_PROFILE_COLUMNS)


def statement_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total debt, free cash flow and financial ratios per period from the available statements."""
    statements = reshape.union_relations(
        schemas.read_tables(spark, data_dir, RATIO_MEASURES)
    )
    latest_value_exprs = {
        measure: f"max_by({measure}, load_timestamp) FILTER (WHERE source_relation = '{table.name}')"
        for table, measures in RATIO_MEASURES.items()
        for measure in measures
    }
    periods = summarise(statements, schemas.REPORT_KEY, latest_value_exprs)

    def cast_to_decimal(*measures: str) -> list[str]:
        return [f"CAST({measure} AS DECIMAL(19, 0))" for measure in measures]

    debt = safe_add(*cast_to_decimal(*DEBT_MEASURES))
    free_cash_flow = safe_subtract(
        *cast_to_decimal("operating_cashflow", "capital_expenditures")
    )
    measures = {
        "total_debt": f"CAST({debt} AS DECIMAL(21, 0))",
        "free_cash_flow": f"CAST({free_cash_flow} AS DECIMAL(21, 0))",
        "net_margin": safe_divide("net_income", "total_revenue"),
        "current_ratio": safe_divide(
            "total_current_assets", "total_current_liabilities"
        ),
        "debt_to_equity": safe_divide(debt, "total_shareholder_equity"),
    }
    return periods.selectExpr(*schemas.REPORT_KEY, *alias_expressions(measures))


def office_move_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the great-circle distance of each office move in miles and kilometres."""
    coordinate_columns = ("lat_1", "lon_1", "lat_2", "lon_2")
    distances = {
        f"distance_{unit}": great_circle_distance(*coordinate_columns, unit)
        for unit in ("mi", "km")
    }
    return schemas.OFFICE_MOVES.read(spark, data_dir).selectExpr(
        "move_id", "symbol", *alias_expressions(distances)
    )


def website_url_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the host, path and UTM parameters from each company's current and historical website URLs."""
    url_parts = {"host": url_host("website"), "path": url_path("website")}
    url_parts |= {
        name: url_parameter("website", name) for name in ("utm_source", "utm_medium")
    }
    websites = (
        schemas.COMPANY.read(spark, data_dir)
        .selectExpr("symbol", "website")
        .filter("website IS NOT NULL")
    )
    return websites.distinct().selectExpr("*", *alias_expressions(url_parts))

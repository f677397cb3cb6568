"""Data quality checks for a directory of raw tables. Most return only violations, so valid data yields no rows."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickerlake import schemas
from tickerlake.defaults import RUN_TIME
from tickerlake.functions.casts import timestamp_to_date, nan_to_null
from tickerlake.functions.sql import literal
from tickerlake.operators import checks, reshape, statistics
from tickerlake.operators.aggregate import summarise
from tickerlake.operators.dedupe import audit_duplicates
from tickerlake.plans.quality import constraints
from tickerlake.session import checkpoint_dataframe, new_scratch_path
from tickerlake.sources.stored import StoredTable

log = logging.getLogger(__name__)

# Placeholder strings that vendors use for missing values.
PLACEHOLDERS = ("N/A", "None", "Unknown", "-")

_CLOSE, _LOW, _HIGH = map(nan_to_null, ("close_price", "low_price", "high_price"))

PRICE_RULES = {}
TEXT_RULES = {}
SERIES_RULES = {}


def _log_check_failures(
    check_name: str, df: DataFrame, failure_aggregates: dict[str, str]
) -> DataFrame:
    """Log a check's failure counts and return its result, checkpointed to avoid recomputation."""
    df = checkpoint_dataframe(df)
    counts = summarise(df, [], failure_aggregates).first()
    log.log(
        logging.WARNING if any(counts) else logging.INFO,
        "%s failures: %s",
        check_name,
        counts.asDict(),
    )
    return df


def check_price_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per raw bar and violated price validation rule."""
    violations = checks.find_rule_violations(
        schemas.PRICES.read(spark, data_dir), PRICE_RULES
    )
    return violations.selectExpr("rule_name", "symbol", "date", "load_timestamp")


def check_profile_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each blank or placeholder value in the company profiles' string columns."""
    profile_text = schemas.COMPANY.read(spark, data_dir).selectExpr(
        *schemas.COMPANY.columns_of_type("string")
    )
    violations = checks.find_rule_violations(
        reshape.unpivot(profile_text, field_name="column_name"),
        TEXT_RULES,
        "check_name",
    )
    return summarise(
        violations, ["column_name", "value", "check_name"], {"row_count": "count(*)"}
    )


def check_series_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return symbols with no volume, a constant price, or too many missing closing prices."""
    return checks.find_group_rule_violations(
        schemas.PRICES.read(spark, data_dir), ["symbol"], SERIES_RULES
    )


def check_statement_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare income statement and balance sheet row counts for each symbol."""
    income, balance = (
        table.read(spark, data_dir)
        for table in (schemas.INCOME_STATEMENT, schemas.BALANCE_SHEET)
    )
    return _log_check_failures(
        "statement counts",
        checks.compare_counts(income, balance, ["symbol"]),
        checks.COUNT_FAILURES,
    )


def check_net_income_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net income records found in either the income statement or the cash flow statement, but not both."""
    income, cash_flow = (
        table.read(spark, data_dir)
        for table in (schemas.INCOME_STATEMENT, schemas.CASH_FLOW)
    )
    differences = checks.symmetric_difference(
        income, cash_flow, [*schemas.REPORT_KEY, "net_income"]
    )
    return _log_check_failures("net income", differences, checks.DIFFERENCE_FAILURES)


def check_load_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price loads whose date range overlaps the next load for the same symbol."""
    date_bounds = {
        "lower_bound": timestamp_to_date("min(date)"),
        "upper_bound": f"{timestamp_to_date('max(date)')} + 1",
    }
    loads = summarise(
        schemas.PRICES.read(spark, data_dir), ["symbol", "load_timestamp"], date_bounds
    )
    return checks.find_conflicting_ranges(
        loads, "lower_bound", "upper_bound", ["symbol"], tie_break=["load_timestamp"]
    )


def check_price_recency(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    max_age_days: int = 10,
) -> DataFrame:
    """Return symbols whose latest bar is older than ``max_age_days`` as of ``run_time``."""
    prices = schemas.PRICES.read(spark, data_dir)
    return checks.find_stale_groups(
        prices, "date", "day", max_age_days, run_time, ["symbol"], ignore_time=True
    )


def check_traded_symbols_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars with positive volume whose symbol was never marked as actively trading."""
    traded_bars = schemas.PRICES.read(spark, data_dir).filter("volume > 0")
    active_companies = schemas.COMPANY.read(spark, data_dir).filter(
        "is_actively_trading"
    )
    return checks.find_orphans(
        traded_bars, "symbol", active_companies, "symbol"
    ).selectExpr("symbol", "date", "volume", "load_timestamp")


def check_quarter_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly reports whose fiscal month is not three months after the company's previous report."""
    reports = reshape.union_relations(
        schemas.read_tables(spark, data_dir, schemas.REPORT_TABLES),
        include=schemas.REPORT_KEY,
        source_column="table_name",
        where="report_type = 'quarterly'",
    )
    month_expr = f"trunc({timestamp_to_date('fiscal_date_ending')}, 'month')"
    months = reports.selectExpr("table_name", "symbol", f"{month_expr} AS fiscal_month")
    sequence_breaks = checks.find_sequence_breaks(
        months.distinct(), "fiscal_month", 3, "month", ["table_name", "symbol"]
    )
    return sequence_breaks.selectExpr(
        "* EXCEPT (previous_value)",
        "previous_value AS previous_month",
        "CAST(months_between(fiscal_month, previous_value) AS INT) AS months_apart",
    )


def check_unique_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate (symbol, date) keys in the raw bars, with the number of distinct loads for each."""
    aggregates = {"load_count": "count(DISTINCT load_timestamp)"}
    return checks.repeated_keys(
        schemas.PRICES.read(spark, data_dir), schemas.BAR_KEY, aggregates
    )


def audit_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each not-null, key and enum constraint on the raw tables."""
    return constraints.audit_constraints(
        schemas.read_tables(spark, data_dir, constraints.AUDITED_TABLES)
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values in every column of the raw tables."""
    return reshape.union_all(
        [
            statistics.null_profile(table.read(spark, data_dir)).selectExpr(
                f"{literal(table.name)} AS table_name", "*"
            )
            for table in schemas.RAW_TABLES
        ]
    )


def duplicate_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return raw bars that have exact duplicates, and write the deduplicated table to ``output_dir``."""
    audit = audit_duplicates(schemas.PRICES.read(spark, data_dir))
    output_table = StoredTable(
        spark, output_dir or new_scratch_path(spark, "distinct-prices")
    )
    output_table.replace(audit.distinct_rows)
    log.info(
        "%d surplus price rows; the table without them is in %s",
        audit.total_surplus,
        output_table.path,
    )
    return audit.repeated

"""The SCD2 company history, the company dimension built from it, and the date dimensions."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tickerlake.functions.calendars import LEGACY_CALENDAR, MARKET_CALENDAR, Calendar
from tickerlake.functions.casts import day_number
from tickerlake.functions.keys import surrogate_key
from tickerlake.functions.sql import literal
from tickerlake.operators.history import merge_scd2_history
from tickerlake.operators.series import date_spine
from tickerlake.plans.warehouse.staging import COMPANY_INFORMATION
from tickerlake.sources.stored import StoredTable

# Quote columns change with every load. Tracking them would create a new version of every company each day.
QUOTE_COLUMNS = """
    current_price market_cap beta last_dividend change_value change_percentage volume average_volume price_range
""".split()
TRACKED_COLUMNS = [
    name
    for name in COMPANY_INFORMATION.columns
    if name not in ("company_info_id", *QUOTE_COLUMNS)
]

BEGINNING_OF_TIME = datetime(1900, 1, 1)
END_OF_TIME = datetime(9999, 12, 31)


def build_company_history(
    raw_company_df: DataFrame,
    run_time: datetime,
    existing_df: DataFrame | None = None,
    tracked_columns: Sequence[str] = TRACKED_COLUMNS,
) -> DataFrame:
    """Build the full SCD2 company history from profile loads, merging into ``existing_df`` if given."""
    versions_df = merge_scd2_history(
        None if existing_df is None else existing_df.drop("scd_id"),
        COMPANY_INFORMATION.apply(raw_company_df, run_time),
        keys=["symbol"],
        tracked=tracked_columns,
        observed_at="source_load_timestamp",
        tie_break="company_info_id",
    )
    return versions_df.selectExpr(
        f"{surrogate_key(['company_info_id', 'valid_from'], '|')} AS scd_id", "*"
    )


def update_company_history(
    table: StoredTable, raw_company_df: DataFrame, run_time: datetime
) -> DataFrame:
    """Merge profile loads into a stored history and return it. Reapplying a load leaves the history unchanged."""
    return table.replace(
        build_company_history(
            raw_company_df, run_time, table.read() if table.exists() else None
        )
    )


def select_version_overview(history_df: DataFrame) -> DataFrame:
    """Select the keys, validity range and main attributes of each company version."""
    return history_df.selectExpr(
        *"scd_id company_info_id symbol company_name industry sector ceo current_price valid_from valid_to".split()
    )


def dim_company(history_df: DataFrame) -> DataFrame:
    """Build the company dimension, extending each symbol's validity ranges to all time so older facts still join."""
    return history_df.selectExpr(
        "scd_id AS company_key",
        "company_info_id AS company_id",
        "* EXCEPT (scd_id, company_info_id, valid_from, valid_to, is_first_version)",
        f"if(is_first_version, {literal(BEGINNING_OF_TIME)}, valid_from) AS valid_from",
        f"coalesce(valid_to, {literal(END_OF_TIME)}) AS valid_to",
        "valid_to IS NULL AS is_current",
    )


def _build_date_spine(spark: SparkSession, calendar: Calendar) -> DataFrame:
    spine_df = date_spine(
        spark, "day", calendar.first_day, calendar.last_day + timedelta(days=1)
    )
    return spine_df.selectExpr(
        f"{day_number('date_day')} AS date_key", "date_day AS full_date"
    )


def dim_date(spark: SparkSession, calendar: Calendar = MARKET_CALENDAR) -> DataFrame:
    """Build the date dimension: one row per day, with ISO weeks and weekdays (Monday = 1)."""
    return _build_date_spine(spark, calendar).selectExpr(
        "*",
        "day(full_date) AS day_of_month",
        "month(full_date) AS month_number",
        "quarter(full_date) AS quarter_number",
        "year(full_date) AS year_number",
        "weekday(full_date) + 1 AS day_of_week",
        "weekofyear(full_date) AS week_of_year",
        "date_format(full_date, 'EEEE') AS day_name",
        "date_format(full_date, 'MMMM') AS month_name",
        "weekday(full_date) > 4 AS is_weekend",
        "full_date = last_day(full_date) AS is_month_end",
    )


def dim_time(spark: SparkSession, calendar: Calendar = LEGACY_CALENDAR) -> DataFrame:
    """Build the market cap fact's date dimension, with Monday = 0 and names padded to nine characters."""
    return dim_date(spark, calendar).selectExpr(
        "date_key",
        "full_date",
        "year_number AS year",
        "quarter_number AS quarter",
        "month_number AS month",
        "rpad(month_name, 9) AS month_name",
        "week_of_year",
        "dayofyear(full_date) AS day_of_year",
        "day_of_week - 1 AS day_of_week",
        "rpad(day_name, 9) AS day_name",
        "is_weekend",
        "day_of_month = 1 AS is_month_start",
        "is_month_end",
    )

"""Deduplicate prices to one bar per company and day, as input to the marts and all research queries.

This is the only place that handles data skew in prices. The raw table is deduplicated by symbol *and date*, which
spreads a frequently reloaded symbol across many tasks. Downstream, each symbol has at most one row per calendar
day, so per-symbol windows and groups are bounded in size.
"""

from pyspark.sql import DataFrame

from tickerlake.functions.calendars import MARKET_CALENDAR
from tickerlake.functions.casts import timestamp_to_date, to_fixed_point
from tickerlake.operators.dedupe import first_per_key
from tickerlake.operators.partitioning import repartition_by_row_count
from tickerlake.plans.warehouse.staging import STAGED_SYMBOL
from tickerlake.schemas import BAR_KEY, PRICE_COLUMNS


def daily_bars(raw_prices: DataFrame) -> DataFrame:
    """Return the most recently loaded bar per staged symbol and calendar day, with the price fact's column types.

    Raw input is required because ties are broken by the raw time of day and symbol, which the fact table does not
    retain. Prices are rounded and the time is split from the date before the shuffle, since small integers compress
    far better.
    """
    staged_bars = raw_prices.selectExpr(
        f"{STAGED_SYMBOL} AS symbol",
        f"{timestamp_to_date('date')} AS date",
        *(f"{to_fixed_point(column)} AS {column}" for column in PRICE_COLUMNS),
        "volume",
        "load_timestamp",
        f"date - CAST({timestamp_to_date('date')} AS TIMESTAMP_NTZ) AS time_of_day",
        "symbol AS raw_symbol",
    ).filter(MARKET_CALENDAR.contains("date"))
    latest_bars = first_per_key(
        staged_bars, BAR_KEY, "load_timestamp DESC, time_of_day DESC, raw_symbol DESC"
    )
    return latest_bars.selectExpr(*BAR_KEY, *PRICE_COLUMNS, "volume")


def build_price_history(raw_prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Return trading sessions: daily bars with a non-null closing price for the symbols in ``companies``.

    ``companies`` can be the raw profiles or the company dimension. Large datasets are repartitioned by symbol into
    partitions of bounded size, which the indicators, export and models reuse. Sizing them triggers a count of the
    raw rows.
    """
    known_symbols = companies.selectExpr(f"{STAGED_SYMBOL} AS symbol").distinct()
    valid_bars, row_count = (
        daily_bars(raw_prices).filter("close_price IS NOT NULL"),
        raw_prices.count(),
    )
    valid_bars, known_symbols = (
        repartition_by_row_count(df, ["symbol"], row_count)
        for df in (valid_bars, known_symbols)
    )
    # Avoid a semi join: Spark would push it below the deduplication and shuffle the raw rows by symbol alone.
    return valid_bars.join(known_symbols, "symbol")

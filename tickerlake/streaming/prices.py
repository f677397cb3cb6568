"""Streaming updates to the price table and each symbol's latest indicators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.casts import timestamp_to_date, finite_or_null, month_number
from tickerlake.functions.indicators import ema_decay
from tickerlake.operators.aggregate import summarise
from tickerlake.operators.dedupe import deduplicate_by_latest_load
from tickerlake.plans.maintenance.jobs import get_price_table
from tickerlake.schemas import BAR_KEY, PRICES
from tickerlake.session import run_in_parallel
from tickerlake.sources.stored import PartitionedTable, MergeOnReadTable
from tickerlake.streaming.landing import Landing

SMA_LENGTHS = (7, 21)
EMA_SPANS = (12, 26)

BAR_SCHEMA = "symbol string, date timestamp_ntz, month int, close double, load_timestamp timestamp_ntz"
MONTH_SCHEMA = """symbol string, month int, bar_count bigint, first_close double, last_date timestamp_ntz,
                  newest_closes array<double>, weighted12 double, weighted26 double"""
INDICATOR_SCHEMA = """symbol string, bar_count bigint, last_date timestamp_ntz, last_close double,
                      sma7 double, sma21 double, ema12 double, ema26 double, macd double"""


def merge_bars(table: PartitionedTable, batch_df: DataFrame) -> set[int]:
    """Upsert bars, keeping the latest load of each regardless of arrival order. Return the rewritten months."""
    return table.merge(
        batch_df,
        lambda existing_df, new_df: deduplicate_by_latest_load(
            existing_df.unionByName(new_df), BAR_KEY
        ),
    )


def stream_prices(
    spark: SparkSession, landing: Landing, path: str, compact: bool = False
) -> DataFrame:
    """Merge new bars into the price table at ``path`` and return its current rows."""
    table = get_price_table(spark, path)
    landing.drain(spark, PRICES, lambda batch_df: merge_bars(table, batch_df))
    if compact:
        table.compact()
    return table.read()


class LatestIndicators:
    """Maintains each symbol's latest moving averages and MACD, handling late bars and corrections of any age.

    An EMA depends on the entire series, but as a weighted sum it can be computed from daily and monthly partial
    aggregates. Each batch writes its bars, its symbols' aggregates for the affected months, and one indicator
    row per symbol in the batch.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.bars = MergeOnReadTable(
            spark,
            f"{root}/bars",
            BAR_SCHEMA,
            (*BAR_KEY, "month"),
            "load_timestamp DESC",
        )
        self.months = MergeOnReadTable(
            spark, f"{root}/months", MONTH_SCHEMA, ("symbol", "month")
        )
        self.symbols = MergeOnReadTable(
            spark, f"{root}/indicators", INDICATOR_SCHEMA, ("symbol",)
        )

    def apply(self, batch_df: DataFrame) -> None:
        """Upsert bars, then update the monthly aggregates and indicators. A replay repeats all three steps."""
        closes_df = batch_df.selectExpr(
            *BAR_KEY,
            f"{month_number('date')} AS month",
            f"{finite_or_null('close_price')} AS close",
            "load_timestamp",
        )
        new_bars_df = self.bars.revise(deduplicate_by_latest_load(closes_df, BAR_KEY))
        if months := [
            month for (month,) in new_bars_df.select("month").distinct().collect()
        ]:
            affected_bars_df = self.bars.read(new_bars_df).filter(
                F.col("month").isin(months)
            )
            monthly_df = self.months.revise(_summarise_months(affected_bars_df))
            self.symbols.revise(
                _compute_indicators(
                    _merge_segment_summaries(self.months.read(monthly_df), ["symbol"])
                )
            )

    def read(self) -> DataFrame:
        """Return one row per symbol with a close. Symbols whose closes were all retracted have ``bar_count`` 0."""
        return self.symbols.read().filter("bar_count > 0")


def stream_indicators(
    spark: SparkSession, landing: Landing, root: str, compact: bool = False
) -> DataFrame:
    """Update the indicators stored under ``root`` after each batch of new bars, and return them."""
    state = LatestIndicators(spark, root)
    landing.drain(spark, PRICES, state.apply)
    if compact:
        run_in_parallel(
            spark, MergeOnReadTable.compact, [state.bars, state.months, state.symbols]
        )
    return state.read()


def _summarise_months(bars_df: DataFrame) -> DataFrame:
    """Aggregate bars by day, then by month, so no window partition holds more than one day of a symbol's bars."""
    bar_summaries_df = bars_df.selectExpr(
        "symbol",
        "month",
        f"{timestamp_to_date('date')} AS day",
        "if(close IS NULL, 0, 1) AS bar_count",
        "close AS first_close",
        "date AS last_date",
        "array(close) AS newest_closes",
        *(f"close AS weighted{span}" for span in EMA_SPANS),
    )
    return _merge_segment_summaries(
        _merge_segment_summaries(bar_summaries_df, ["symbol", "month", "day"]),
        ["symbol", "month"],
    )


def _merge_segment_summaries(segments_df: DataFrame, keys: list[str]) -> DataFrame:
    """Merge segment summaries into one row per key. A segment's ``age`` is the number of bars after it."""
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY last_date DESC ROWS UNBOUNDED PRECEDING"
    with_age_df = segments_df.selectExpr(
        "*",
        f"if(bar_count > 0, sum(bar_count) OVER ({window_spec}) - bar_count, NULL) AS age",
    )
    max_lookback = max(SMA_LENGTHS)
    recent_segments_expr = (
        f"collect_list(struct(age, newest_closes)) FILTER (WHERE age < {max_lookback})"
    )
    aggregations = {
        "bar_count": "sum(bar_count)",
        "first_close": "max_by(first_close, age)",
        "last_date": "min_by(last_date, age)",
        "newest_closes": f"slice(flatten(sort_array({recent_segments_expr}).newest_closes), 1, {max_lookback})",
        **{
            f"weighted{span}": f"sum(weighted{span} * pow({ema_decay(span)}D, age))"
            for span in EMA_SPANS
        },
    }
    return summarise(with_age_df, keys, aggregations)


def _compute_indicators(summaries_df: DataFrame) -> DataFrame:
    def build_ema_expr(span: int) -> str:
        return f"(1 - {ema_decay(span)}D) * weighted{span} + first_close * pow({ema_decay(span)}D, bar_count)"

    def build_sma_expr(length: int) -> str:
        sum_expr = f"aggregate(slice(newest_closes, 1, {length}), 0D, (a, b) -> a + b)"
        return f"if(bar_count < {length}, NULL, {sum_expr} / {length})"

    return summaries_df.selectExpr(
        "symbol",
        "bar_count",
        "last_date",
        "get(newest_closes, 0) AS last_close",
        *(f"{build_sma_expr(length)} AS sma{length}" for length in SMA_LENGTHS),
        *(f"{build_ema_expr(span)} AS ema{span}" for span in EMA_SPANS),
    ).selectExpr("*", "ema12 - ema26 AS macd")

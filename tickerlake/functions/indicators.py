"""Technical indicators as window expressions over one row per ``symbol`` and ``date``.

All indicators share the same partitioning and ordering, so together they need only one shuffle and one sort.
Window frames count trading sessions, not calendar days. With one row per day, partition size is bounded by the
length of the calendar.
"""

import math

from tickerlake.functions.calendars import MARKET_CALENDAR
from tickerlake.functions.casts import nan_to_null

SERIES_WINDOW_SPEC = "PARTITION BY symbol ORDER BY date"
CUMULATIVE_WINDOW = (
    f"({SERIES_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
)
UNBOUNDED_WINDOW = (
    f"({SERIES_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
)
SESSION_NUMBER = f"row_number() OVER ({SERIES_WINDOW_SPEC})"


def previous(value: str) -> str:
    """Return the value from the previous trading session."""
    return f"lag({value}) OVER ({SERIES_WINDOW_SPEC})"


def rolling(aggregate: str, value: str, periods: int) -> str:
    """Aggregate the last ``periods`` rows, allowing partial windows at the start. Nulls are ignored."""
    return f"{aggregate}({value}) OVER ({SERIES_WINDOW_SPEC} ROWS BETWEEN {periods - 1} PRECEDING AND CURRENT ROW)"


def rolling_full_window(aggregate: str, value: str, periods: int) -> str:
    """Compute a rolling sum, mean or stddev of doubles; null unless the frame has ``periods`` non-null values.

    Spark recomputes the frame for every row, so counting its values would cost as much as the aggregate itself.
    Instead, nulls propagate through the aggregate as NaN, and the row number determines whether the frame is full.
    """
    aggregate_or_nan = rolling(
        aggregate, f"coalesce({value}, CAST('NaN' AS DOUBLE))", periods
    )
    return f"CASE WHEN {SESSION_NUMBER} >= {periods} THEN {nan_to_null(aggregate_or_nan)} END"


def sma(value: str, periods: int) -> str:
    """Compute the simple moving average."""
    return f"({rolling_full_window('sum', value, periods)} / {periods})"


def volatility(value: str, periods: int) -> str:
    """Compute the rolling sample standard deviation."""
    return rolling_full_window("stddev_samp", value, periods)


def bollinger_bands(
    moving_avg: str, stddev: str, num_stddevs: int = 2
) -> dict[str, str]:
    """Compute ``upper_band`` and ``lower_band`` from a moving average and standard deviation over the same frame."""
    band_offset = f"{num_stddevs} * {stddev}"
    return {
        "upper_band": f"{moving_avg} + {band_offset}",
        "lower_band": f"{moving_avg} - {band_offset}",
    }


def return_pct(close: str, previous_close: str) -> str:
    """Compute the session's percentage return; null if the previous close is zero."""
    return f"({close} / nullif({previous_close}, 0) - 1) * 100"


def rsi(close: str, previous_close: str, periods: int = 14) -> str:
    """Compute the SMA-based relative strength index: gains as a percentage of absolute changes; null if flat."""
    change = f"({close} - {previous_close})"
    gains = rolling("sum", f"greatest({change}, 0)", periods)
    return f"100 * try_divide({gains}, {rolling_full_window('sum', f'abs{change}', periods)})"


def atr(high: str, low: str, previous_close: str, periods: int = 14) -> str:
    """Compute the average true range."""
    true_range = f"greatest({high} - {low}, abs({high} - {previous_close}), abs({low} - {previous_close}))"
    return sma(true_range, periods)


def ema_decay(span: int) -> float:
    """Return the decay factor (the weight of the previous EMA value) for the given span."""
    if span < 2:
        raise ValueError("an exponential average needs a span of at least 2")
    return 1 - 2 / (span + 1)


def ema(
    value: str,
    previous_value: str,
    position: str,
    span: int,
    max_rows: int = MARKET_CALENDAR.days,
) -> str:
    """Compute the exponential moving average, seeded with the first value. ``position`` is the 1-based row number.

    The recurrence is unrolled to avoid a Python worker: the EMA equals the current value minus the sum of all
    changes so far, each decayed by its age. Computing weights relative to a fixed anchor row turns this into a
    cumulative sum. The anchor is reset before the weights would overflow a double, and each anchor looks back
    until the weights are 40 orders of magnitude below double precision.
    """
    decay = ema_decay(span)
    segment_size, lookback = (int(digits / -math.log10(decay)) for digits in (200, 56))
    branches = []
    for anchor in range(0, max_rows, segment_size):
        weighted_change = f"coalesce({value} - {previous_value}, 0) * pow({decay}D, {anchor} - {position})"
        in_range = f"{position} BETWEEN {anchor - lookback} AND {anchor + segment_size}"
        cumulative_sum = f"sum(CASE WHEN {in_range} THEN {weighted_change} END) OVER {CUMULATIVE_WINDOW}"
        decayed_sum = f"{cumulative_sum} * pow({decay}D, {position} - {anchor} + 1)"
        branches.append(
            f"WHEN {position} <= {anchor + segment_size} THEN {decayed_sum}"
        )
    return f"{value} - CASE {' '.join(branches)} ELSE raise_error('a series has over {max_rows} rows') END"

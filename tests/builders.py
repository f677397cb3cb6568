"""Builders for small test DataFrames. All symbols, prices and vendor responses are synthetic."""

import json
from datetime import date, datetime, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tickerlake import schemas
from tickerlake.session import create_small_dataframe

FIRST_DAY = date(2024, 1, 1)


def january_timestamp(day: int, hour: int = 0) -> datetime:
    """Return a timestamp for the given day and hour in January 2024. Day 1 is a Monday."""
    return datetime(2024, 1, 1, hour) + timedelta(days=day - 1)


def sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first."""
    rows = df.selectExpr(*(columns or "*")).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def sorted_values(df: DataFrame, column: str) -> list:
    """Collect one column's values in sorted order."""
    return [value for (value,) in sorted_rows(df, column)]


def raw(
    spark: SparkSession, table: schemas.Table, columns: str, *rows: tuple
) -> DataFrame:
    """Build a DataFrame with the schema of ``table`` from values for the space-separated ``columns``.

    ``load_timestamp`` defaults to 2024-01-01, and all other unspecified columns are null.
    """
    records = (
        {"load_timestamp": january_timestamp(1)}
        | dict(zip(columns.split(), row, strict=True))
        for row in rows
    )
    return create_small_dataframe(
        spark,
        ([record.get(name) for name in table.columns] for record in records),
        table.ddl,
    )


def make_vendor_responses(
    spark: SparkSession, endpoint: str, *rows: tuple, first_id: int = 1
) -> DataFrame:
    """Build vendor responses with sequential IDs from ``(symbol, body, load_timestamp)`` tuples.

    List and dict bodies are serialized as JSON.
    """
    response_rows = (
        (
            response_id,
            symbol,
            endpoint,
            json.dumps(body) if isinstance(body, list | dict) else body,
            load_timestamp,
        )
        for response_id, (symbol, body, load_timestamp) in enumerate(
            rows, start=first_id
        )
    )
    return create_small_dataframe(spark, response_rows, schemas.VENDOR_PAYLOADS.ddl)


def make_daily_sessions(
    spark: SparkSession, closes_by_symbol: dict[str, list[float]]
) -> DataFrame:
    """Build daily OHLCV rows from closing prices, with high and low at close +/- 1 and varying volume."""
    rows = (
        (
            symbol,
            FIRST_DAY + timedelta(days=i),
            close,
            close + 1,
            close - 1,
            close,
            100 + i * 37 % 50,
        )
        for symbol, closes in closes_by_symbol.items()
        for i, close in enumerate(map(float, closes))
    )
    price_ddl = ", ".join(f"{name} double" for name in schemas.PRICE_COLUMNS)
    return create_small_dataframe(
        spark, rows, f"symbol string, date date, {price_ddl}, volume bigint"
    )


def random_walk(length: int, seed: int = 0) -> np.ndarray:
    """Generate closing prices from a geometric random walk starting near 100."""
    return 100 * np.exp(np.random.default_rng(seed).normal(0, 0.01, length).cumsum())

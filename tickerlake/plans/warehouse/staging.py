"""Staging views that cast types, trim strings and add surrogate keys to raw tables. No rows are added or dropped."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from tickerlake import schemas
from tickerlake.functions.casts import (
    clean_text,
    timestamp_to_date,
    to_fixed_point,
    parse_iso_date,
)
from tickerlake.functions.keys import surrogate_key
from tickerlake.functions.sql import literal, alias_expressions
from tickerlake.sources.catalog import Warehouse

STAGED_SYMBOL = clean_text("symbol", 50)


@dataclass(frozen=True)
class StagingView:
    """A projection of one raw table, defined as ``{column: expression}``.

    Surrogate keys hash the raw values, so two raw symbols that normalise to the same value get different keys.
    """

    name: str
    source: schemas.Table
    columns: Mapping[str, str]

    def select_list(self, run_time: datetime | None) -> list[str]:
        audit_columns = {
            "source_load_timestamp": "load_timestamp",
            "processed_at": literal(run_time),
        }
        return alias_expressions({**self.columns, **audit_columns})

    def apply(self, raw_df: DataFrame, run_time: datetime | None = None) -> DataFrame:
        """Apply the projection to any DataFrame with the raw table's schema."""
        return raw_df.selectExpr(*self.select_list(run_time))

    def publish(self, warehouse: Warehouse, run_time: datetime) -> DataFrame:
        """Publish the projection as a view over the warehouse's raw table."""
        source = warehouse.relation("raw", self.source.name)
        return warehouse.publish_view(
            "staging", self.name, self.select_list(run_time), source
        )


def _passthrough_columns(*names: str) -> dict[str, str]:
    return {name: name for name in names}


def _clean_text_or_unknown(column: str, max_length: int | None = None) -> str:
    return clean_text(f"coalesce({column}, 'Unknown')", max_length)


def _report_period_columns(id_column: str) -> dict[str, str]:
    return {
        id_column: surrogate_key(schemas.REPORT_KEY),
        "symbol": STAGED_SYMBOL,
        "report_type": clean_text("report_type", 50),
        "fiscal_date_ending": timestamp_to_date("fiscal_date_ending"),
    }


def _build_statement_view(
    entity: str, source: schemas.Table, excluded_columns: Collection[str] = ()
) -> StagingView:
    measures = [
        name
        for name in source.columns_of_type("bigint")
        if name not in excluded_columns
    ]
    currency = {"reported_currency": clean_text("reported_currency", 10)}
    return StagingView(
        f"stg_{entity}",
        source,
        _report_period_columns(f"{entity}_id")
        | currency
        | _passthrough_columns(*measures),
    )


STOCK_PRICE = StagingView(
    "stg_stock_price",
    schemas.PRICES,
    {
        "stock_price_id": surrogate_key(schemas.BAR_KEY),
        "symbol": STAGED_SYMBOL,
        **{price: to_fixed_point(price) for price in schemas.PRICE_COLUMNS},
        "volume": "volume",
        "date": timestamp_to_date("date"),
    },
)

COMPANY_INFORMATION = StagingView(
    "stg_company_information",
    schemas.COMPANY,
    {
        "company_info_id": surrogate_key(["symbol"]),
        "symbol": STAGED_SYMBOL,
        "company_name": _clean_text_or_unknown("company_name", 255),
        **{
            f"{identifier}_code": clean_text(identifier, 20)
            for identifier in ("cik", "isin", "cusip")
        },
        "exchange_full_name": _clean_text_or_unknown("exchange_full_name", 255),
        "exchange_code": _clean_text_or_unknown("exchange_code", 50),
        "industry": _clean_text_or_unknown("industry", 100),
        "sector": _clean_text_or_unknown("sector", 100),
        "current_price": to_fixed_point("price"),
        "market_cap": "CAST(market_cap AS DECIMAL(24, 2))",
        "beta": to_fixed_point("beta", 10),
        "last_dividend": to_fixed_point("last_dividend"),
        "change_value": to_fixed_point("change_value"),
        "change_percentage": to_fixed_point("change_percentage", 10),
        **_passthrough_columns("volume", "average_volume"),
        "price_range": clean_text("price_range", 100),
        "currency": clean_text("currency", 10),
        "ceo": _clean_text_or_unknown("ceo"),
        "website": clean_text("website"),
        "description": clean_text("description"),
        **{
            column: _clean_text_or_unknown(column)
            for column in ("country", "state", "city")
        },
        "address": clean_text("address"),
        "zip_code": clean_text("zip"),
        "phone": clean_text("phone"),
        **_passthrough_columns(
            "full_time_employees", "is_etf", "is_actively_trading", "is_adr", "is_fund"
        ),
        "ipo_date": timestamp_to_date("ipo_date"),
        "image_url": "image",
        "default_image": "default_image",
    },
)

EARNINGS = StagingView(
    "stg_earnings",
    schemas.EARNINGS,
    {
        **_report_period_columns("earnings_id"),
        "reported_date": parse_iso_date(clean_text("reported_date")),
        **_passthrough_columns(*schemas.EARNINGS.columns_of_type("double")),
        "report_time": "substring(report_time, 1, 10)",
    },
)

BALANCE_SHEET = _build_statement_view("balance_sheet", schemas.BALANCE_SHEET)
CASH_FLOW = _build_statement_view(
    "cash_flow",
    schemas.CASH_FLOW,
    ("proceeds_from_issuance_of_long_term", "proceeds_from_sale_of_treasury_stock"),
)
INCOME_STATEMENT = _build_statement_view("income_statement", schemas.INCOME_STATEMENT)

VIEWS = (
    STOCK_PRICE,
    COMPANY_INFORMATION,
    EARNINGS,
    BALANCE_SHEET,
    CASH_FLOW,
    INCOME_STATEMENT,
)

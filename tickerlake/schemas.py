"""Explicit schemas and natural keys for every input table. Schema inference is never used on inputs."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Table:
    """An input table: its name, its columns with their SQL types, and its natural key."""

    name: str
    columns: Mapping[str, str] = field(compare=False, repr=False)
    key: tuple[str, ...]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    def columns_of_type(self, sql_type: str) -> list[str]:
        return [
            name
            for name, column_type in self.columns.items()
            if column_type == sql_type
        ]

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from the ``<name>.parquet`` file or directory in ``data_dir``."""
        return spark.read.schema(self.ddl).parquet(self.path(data_dir))


def read_tables(
    spark: SparkSession, data_dir: str, tables: Iterable[Table]
) -> dict[str, DataFrame]:
    """Read ``tables`` from ``data_dir`` and return the DataFrames keyed by table name."""
    return {table.name: table.read(spark, data_dir) for table in tables}


# The measures of the three financial statements, in the order in which the vendor reports them.
BALANCE_SHEET_MEASURES = """
    total_assets total_current_assets cash_and_cash_equivalents_at_carrying_value
    cash_and_short_term_investments inventory current_net_receivables total_non_current_assets
    property_plant_equipment accumulated_depreciation_amortization_ppe intangible_assets
    intangible_assets_excluding_goodwill goodwill investments long_term_investments short_term_investments
    other_current_assets other_non_current_assets total_liabilities total_current_liabilities
    current_accounts_payable deferred_revenue current_debt short_term_debt total_non_current_liabilities
    capital_lease_obligations long_term_debt current_long_term_debt long_term_debt_noncurrent
    short_long_term_debt_total other_current_liabilities other_non_current_liabilities
    total_shareholder_equity treasury_stock retained_earnings common_stock common_stock_shares_outstanding
""".split()

CASH_FLOW_MEASURES = """
    operating_cashflow payments_for_operating_activities proceeds_from_operating_activities
    change_in_operating_liabilities change_in_operating_assets depreciation_depletion_and_amortization
    change_in_receivables change_in_inventory capital_expenditures cashflow_from_investment
    cashflow_from_financing proceeds_from_repayments_of_short_term_debt
    payments_for_repurchase_of_common_stock payments_for_repurchase_of_equity
    payments_for_repurchase_of_preferred_stock dividend_payout dividend_payout_common_stock
    dividend_payout_preferred_stock proceeds_from_issuance_of_common_stock
    proceeds_from_issuance_of_long_term proceeds_from_issuance_of_preferred_stock
    proceeds_from_repurchase_of_equity proceeds_from_sale_of_treasury_stock
    change_in_cash_and_cash_equivalents change_in_exchange_rate net_income
""".split()

INCOME_STATEMENT_MEASURES = """
    total_revenue gross_profit cost_of_revenue cost_of_goods_and_services_sold operating_income
    selling_general_and_administrative research_and_development operating_expenses investment_income_net
    net_interest_income interest_income interest_expense non_interest_income other_non_operating_income
    depreciation depreciation_and_amortization income_before_tax income_tax_expense
    interest_and_debt_expense net_income_from_continuing_operations comprehensive_income_net_of_tax
    ebit ebitda net_income
""".split()

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
BAR_KEY = ("symbol", "date")
REPORT_KEY = ("symbol", "fiscal_date_ending", "report_type")


def _define_table(name: str, ddl: str, key: tuple[str, ...]) -> Table:
    return Table(name, dict(column.split() for column in ddl.split(",")), key)


def _define_report_table(name: str, columns_ddl: str) -> Table:
    key_ddl = "symbol string, fiscal_date_ending timestamp_ntz, report_type string"
    return _define_table(
        name, f"{key_ddl}, {columns_ddl}, load_timestamp timestamp_ntz", REPORT_KEY
    )


def _define_statement_table(name: str, measures: list[str]) -> Table:
    return _define_report_table(
        name,
        ", ".join(["reported_currency string", *(f"{m} bigint" for m in measures)]),
    )


TICKERS = _define_table("tickers", "symbol string, company string", ("symbol",))

VENDOR_BARS = _define_table(
    "vendor_bars",
    """bar_id bigint, symbol string, date timestamp_ntz,
       open double, high double, low double, close double, volume bigint""",
    ("bar_id",),
)

VENDOR_PAYLOADS = _define_table(
    "vendor_payloads",
    "payload_id bigint, symbol string, endpoint string, body string, load_timestamp timestamp_ntz",
    ("payload_id",),
)

PRICES = _define_table(
    "raw_prices",
    """symbol string, date timestamp_ntz, open_price double, high_price double, low_price double,
       close_price double, volume bigint, load_timestamp timestamp_ntz""",
    BAR_KEY,
)

COMPANY = _define_table(
    "raw_company",
    """symbol string, company_name string, price double, market_cap bigint, beta double,
       last_dividend double, price_range string, change_value double, change_percentage double,
       volume bigint, average_volume bigint, currency string, cik string, isin string, cusip string,
       exchange_full_name string, exchange_code string, industry string, sector string, ceo string,
       website string, description string, country string, full_time_employees bigint, phone string,
       address string, city string, state string, zip string, image string, ipo_date timestamp_ntz,
       default_image boolean, is_etf boolean, is_actively_trading boolean, is_adr boolean,
       is_fund boolean, load_timestamp timestamp_ntz""",
    ("symbol",),
)

EARNINGS = _define_report_table(
    "raw_earnings",
    """reported_date string, report_time string, reported_eps double, estimated_eps double,
       surprise double, surprise_percentage double""",
)
BALANCE_SHEET = _define_statement_table("raw_balance_sheet", BALANCE_SHEET_MEASURES)
CASH_FLOW = _define_statement_table("raw_cash_flow", CASH_FLOW_MEASURES)
INCOME_STATEMENT = _define_statement_table(
    "raw_income_statement", INCOME_STATEMENT_MEASURES
)

MARKET_CAP = _define_table(
    "raw_market_cap",
    "cap_id bigint, symbol string, date date, market_cap bigint, load_timestamp timestamp_ntz",
    BAR_KEY,
)

OFFICE_MOVES = _define_table(
    "office_moves",
    "move_id bigint, symbol string, lat_1 double, lon_1 double, lat_2 double, lon_2 double",
    ("move_id",),
)

STATEMENT_TABLES = (BALANCE_SHEET, CASH_FLOW, INCOME_STATEMENT)
REPORT_TABLES = (EARNINGS, *STATEMENT_TABLES)
SEASONAL_PRICES = Table("seasonal_prices", PRICES.columns, PRICES.key)

RAW_TABLES = (PRICES, COMPANY, *REPORT_TABLES)

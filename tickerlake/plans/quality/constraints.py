"""Audit the raw tables against database-style constraints, which Parquet cannot enforce."""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from tickerlake import schemas
from tickerlake.functions import rules
from tickerlake.functions.calendars import LEGACY_CALENDAR
from tickerlake.functions.casts import timestamp_to_date, nan_to_null
from tickerlake.operators.aggregate import summarise
from tickerlake.operators.checks import find_orphans, repeated_keys
from tickerlake.operators.data_tests import DataTest, run_tests
from tickerlake.plans.ingest.payloads import REPORT_TYPES

AUDITED_TABLES = (*schemas.RAW_TABLES, schemas.MARKET_CAP)


def _build_uniqueness_test(
    table: schemas.Table, name: str, columns: Sequence[str]
) -> DataTest:
    """Build a uniqueness test that counts every row after the first for each key as a violation."""
    find_duplicate_keys = partial(repeated_keys, keys=columns)
    return DataTest(
        table.name,
        ", ".join(columns),
        name,
        find_duplicate_keys,
        weight="n_records - 1",
    )


def _build_constraint_tests(
    table: schemas.Table, companies: DataFrame
) -> Iterator[DataTest]:
    def find_orphan_symbols(df: DataFrame) -> DataFrame:
        return find_orphans(
            summarise(df, ["symbol"], {"n_records": "count(*)"}),
            "symbol",
            companies,
            "symbol",
        )

    yield _build_uniqueness_test(table, "unique", table.key)
    if table != schemas.COMPANY:
        date_column = table.key[1]
        yield DataTest(
            table.name, "symbol", "company_fk", find_orphan_symbols, weight="n_records"
        )
        yield DataTest(
            table.name,
            date_column,
            "calendar_fk",
            rules.expression_is_true(
                LEGACY_CALENDAR.contains(timestamp_to_date(date_column))
            ),
        )
    if table in schemas.REPORT_TABLES:
        report_type_rule = rules.accepted_values("report_type", REPORT_TYPES)
        yield DataTest(table.name, "report_type", "report_type_enum", report_type_rule)
    if table == schemas.PRICES:
        for column in ("open_price", "close_price", "volume"):
            yield DataTest(
                table.name,
                column,
                f"not_null_{column}",
                rules.not_null(nan_to_null(column)),
            )
    if table == schemas.MARKET_CAP:
        yield _build_uniqueness_test(table, "primary_key", ["cap_id"])


def audit_constraints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table and constraint, with the table's ``row_count`` and the number of ``violations``."""
    constraint_tests = [
        test
        for table in AUDITED_TABLES
        for test in _build_constraint_tests(table, tables[schemas.COMPANY.name])
    ]
    # Count rows with an always-failing rule, which reuses the scan that the other rules already need.
    row_count_tests = [
        DataTest(table.name, "*", "rows", "true") for table in AUDITED_TABLES
    ]
    return (
        run_tests(tables, constraint_tests + row_count_tests)
        .selectExpr(
            "table_name",
            "test_name AS constraint_name",
            "max(if(test_name = 'rows', failures, 0)) OVER (PARTITION BY table_name) AS row_count",
            "failures AS violations",
            "NOT should_error AS passed",
        )
        .filter("constraint_name <> 'rows'")
    )

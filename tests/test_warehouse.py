import hashlib
from datetime import date, datetime

import pytest

from tests.builders import january_timestamp, raw, sorted_rows, sorted_values
from tickerlake.plans.warehouse import bars, build, dimensions, staging
from tickerlake.schemas import COMPANY, EARNINGS, MARKET_CAP, PRICES
from tickerlake.session import checkpoint_dataframe
from tickerlake.sources.catalog import Warehouse


@pytest.fixture(scope="module")
def companies(spark):
    """Build a dimension with one company whose sector changes at 06:00 on 7 January.

    Its other loads differ only in quoted price, whitespace or placeholder values.
    """
    profiles_df = raw(
        spark,
        COMPANY,
        "symbol sector ceo price load_timestamp",
        ("AB", "old", None, 1.0, january_timestamp(2, 6)),
        (" AB", "old ", "Unknown", 2.0, january_timestamp(4, 6)),
        ("AB", "new", None, 3.0, january_timestamp(7, 6)),
    )
    return checkpoint_dataframe(
        dimensions.dim_company(
            dimensions.build_company_history(profiles_df, january_timestamp(31))
        )
    )


def build_daily_bars(spark, *rows, columns="date close_price"):
    return bars.daily_bars(
        raw(spark, PRICES, f"symbol {columns}", *(("AB", *row) for row in rows))
    )


def test_surrogate_key_hashes_raw_symbol_and_timestamp(spark):
    prices_df = raw(
        spark, PRICES, "symbol date", (" AB", datetime(2024, 1, 2, 0, 0, 0, 500_000))
    )
    expected = hashlib.md5(b" AB-2024-01-02 00:00:00.5").hexdigest()
    assert sorted_rows(
        staging.STOCK_PRICE.apply(prices_df), "stock_price_id", "symbol"
    ) == [(expected, "AB")]


def test_company_validity_ranges_cover_full_timeline(companies):
    assert sorted_rows(companies, "valid_from", "valid_to", "sector", "is_current") == [
        (dimensions.BEGINNING_OF_TIME, january_timestamp(7, 6), "old", False),
        (january_timestamp(7, 6), dimensions.END_OF_TIME, "new", True),
    ]


def test_date_and_time_dimensions(spark):
    sunday_filter = "full_date = DATE '2021-01-03'"
    assert (dimensions.dim_date(spark).count(), dimensions.dim_time(spark).count()) == (
        11_323,
        9_496,
    )
    assert sorted_rows(dimensions.dim_date(spark).filter(sunday_filter)) == [
        (
            20210103,
            date(2021, 1, 3),
            3,
            1,
            1,
            2021,
            7,
            53,
            "Sunday",
            "January",
            True,
            False,
        )
    ]
    assert sorted_rows(dimensions.dim_time(spark).filter(sunday_filter)) == [
        (
            20210103,
            date(2021, 1, 3),
            2021,
            1,
            1,
            "January  ",
            53,
            3,
            6,
            "Sunday   ",
            True,
            False,
            False,
        )
    ]


def test_retracted_close_does_not_fall_back_to_older_load(spark, companies):
    prices_df = raw(
        spark,
        PRICES,
        "symbol date close_price load_timestamp",
        *[
            ("AB", january_timestamp(1), 1.0, january_timestamp(2)),
            (" AB", january_timestamp(1), None, january_timestamp(3)),
        ],
        *[
            ("AB", january_timestamp(2), 2.0, january_timestamp(3)),
            ("AB ", january_timestamp(2), 3.0, january_timestamp(3)),
        ],
        *[
            ("AB ", january_timestamp(3), 4.0, january_timestamp(4)),
            ("AB", january_timestamp(3, 16), 5.0, january_timestamp(4)),
        ],
        *[
            ("ab", january_timestamp(1), 6.0, january_timestamp(2)),
            ("AB", datetime(1970, 1, 1), 7.0, january_timestamp(2)),
        ],
    )
    assert sorted_values(
        bars.build_price_history(prices_df, companies), "close_price"
    ) == [3, 5]


def test_register_raw_tables_raises_for_missing_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        build.register_raw_tables(Warehouse.scratch(spark), str(tmp_path / "mistyped"))


def test_builds_only_requested_layer(spark, smallest_data_dir):
    warehouse = Warehouse.scratch(spark)
    build.register_raw_tables(warehouse, smallest_data_dir)
    build.build_warehouse(warehouse, january_timestamp(1), "staging")
    assert {
        entry.tableType
        for entry in spark.catalog.listTables(warehouse.schema("staging"), "stg_*")
    } == {"VIEW"}
    assert len(warehouse.find("staging", "%")) == 6 and not warehouse.find("core", "%")
    with pytest.raises(ValueError, match="layer"):
        build.build_warehouse(warehouse, january_timestamp(1), "gold")

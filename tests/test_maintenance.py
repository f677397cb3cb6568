import math
from pathlib import Path

from tests.builders import january_timestamp, raw, sorted_rows, sorted_values
from tickerlake.plans.maintenance import jobs
from tickerlake.schemas import COMPANY, PRICES, VENDOR_BARS
from tickerlake.sources.catalog import Warehouse
from tickerlake.sources.stored import StoredTable


def test_corrections_rewrite_only_affected_partitions_and_are_idempotent(
    spark, tmp_path
):
    price_table = jobs.get_price_table(spark, tmp_path)
    price_table.replace(
        raw(
            spark,
            PRICES,
            "symbol date open_price close_price",
            ("A", january_timestamp(1), 1, 2),
            ("A", january_timestamp(40), 3, 4),
        )
    )
    corrections = [
        (1, "A", january_timestamp(40), 9),
        (2, "A", january_timestamp(40), math.nan),
        (3, " A", january_timestamp(40), 5),
    ]
    bars_df = raw(spark, VENDOR_BARS, "bar_id symbol date close", *corrections)

    first_run_df = jobs.correct_prices(price_table, bars_df)
    assert sorted_rows(first_run_df, "action", "open_price", "close_price") == [
        ("inserted", None, 5),
        ("kept", 1, 2),
        ("updated", 3, None),
    ]
    assert [path.name for path in Path(price_table.versions()[-1]).glob("part=*")] == [
        "part=202402"
    ]
    assert sorted_rows(
        jobs.correct_prices(price_table, bars_df).drop("action")
    ) == sorted_rows(first_run_df.drop("action"))


def test_delete_delisted_uses_only_latest_profile(spark, tmp_path):
    symbols = ["gone", " gone", "back", "back", "unsure", "unknown"]
    price_table = StoredTable(spark, tmp_path, PRICES.ddl)
    price_table.replace(
        raw(spark, PRICES, "symbol", *((symbol,) for symbol in symbols))
    )
    profiles_df = raw(
        spark,
        COMPANY,
        "symbol is_actively_trading load_timestamp",
        *[
            ("gone", True, january_timestamp(1)),
            ("gone", False, january_timestamp(2)),
            ("no prices", False, january_timestamp(1)),
        ],
        *[
            ("back", False, january_timestamp(1)),
            ("back", True, january_timestamp(2)),
            ("unsure", False, january_timestamp(1)),
            ("unsure", None, january_timestamp(2)),
        ],
    )
    for _ in range(2):
        assert sorted_values(
            jobs.delete_delisted(price_table, profiles_df), "symbol"
        ) == sorted(symbols[1:])


def test_copy_table_via_text_overwrites_target(spark, table, tmp_path):
    warehouse = Warehouse.scratch(spark)
    source_df = table("s string, n int", ("", None), ("", None))
    jobs.copy_table_via_text(
        table("s string, n int", ("earlier", 1)),
        str(tmp_path / "first"),
        warehouse,
        "raw",
        "t",
    )
    target_df = jobs.copy_table_via_text(
        source_df, str(tmp_path / "second"), warehouse, "raw", "t"
    )
    assert target_df.dtypes == source_df.dtypes and sorted_rows(
        target_df
    ) == sorted_rows(source_df)

"""Maintenance jobs for stored tables. Each change is atomic and idempotent."""

from pyspark.sql import DataFrame, SparkSession

from tickerlake.functions.casts import month_number
from tickerlake.operators.aggregate import summarise
from tickerlake.operators.dedupe import deduplicate_by_latest_load
from tickerlake.operators.merge import delete_keys, upsert, with_change
from tickerlake.plans.ingest.prices import normalise_bars
from tickerlake.schemas import BAR_KEY, COMPANY, PRICES
from tickerlake.session import materialise_to_parquet, create_small_dataframe
from tickerlake.sources.catalog import Warehouse
from tickerlake.sources.stored import PartitionedTable, StoredTable
from tickerlake.sources.text import read_bulk_text, write_bulk_text


def get_price_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the price table (one bar per symbol and date), partitioned by month as most changes affect recent days."""
    return PartitionedTable(spark, path, PRICES.ddl, month_number("date"))


def correct_prices(table: PartitionedTable, vendor_bars: DataFrame) -> DataFrame:
    """Upsert the vendor's closes and volumes and return the updated table with each row's ``action``."""
    corrections = materialise_to_parquet(
        normalise_bars(vendor_bars).selectExpr(*BAR_KEY, "close_price", "volume")
    )
    existing_df = table.read(table.partitions_of(corrections))
    table.replace_partitions(upsert(existing_df, corrections, BAR_KEY))
    return with_change(
        table.read(),
        existing_df,
        corrections,
        BAR_KEY,
        "action",
        ("kept", "updated", "inserted"),
    )


def delete_delisted(table: StoredTable, raw_company: DataFrame) -> DataFrame:
    """Delete all rows for symbols marked inactive in their latest profile and return the remaining rows."""
    delisted_symbols = (
        deduplicate_by_latest_load(raw_company, COMPANY.key)
        .filter("NOT is_actively_trading")
        .selectExpr("symbol")
    )
    return table.replace(delete_keys(table.read(), delisted_symbols))


def copy_table_via_text(
    source_df: DataFrame,
    dump_dir: str,
    warehouse: Warehouse,
    layer: str,
    table_name: str,
) -> DataFrame:
    """Export a table as bulk text, load it into a new or truncated table with the same schema, and return the copy."""
    write_bulk_text(source_df, dump_dir)
    warehouse.create_like(layer, table_name, source_df)
    warehouse.truncate(layer, table_name)
    warehouse.insert(
        layer,
        table_name,
        read_bulk_text(source_df.sparkSession, dump_dir, source_df.schema.toDDL()),
    )
    return warehouse.read(layer, table_name)


def summarise_price_shards(
    warehouse: Warehouse, layer_pattern: str, table_pattern: str, exclude: str = ""
) -> DataFrame:
    """Return the row count, date range and total volume per symbol in each price shard matching the LIKE patterns."""
    if warehouse.find(layer_pattern, table_pattern, exclude):
        bars = warehouse.read_matching(layer_pattern, table_pattern, exclude)
    else:
        bars = create_small_dataframe(
            warehouse.spark,
            [],
            f"source_schema string, source_table string, {PRICES.ddl}",
        )
    aggregates = {
        "row_count": "count(*)",
        "first_date": "min(date)",
        "last_date": "max(date)",
        "total_volume": "coalesce(sum(volume), 0)",
    }
    return summarise(bars, ["source_schema", "source_table", "symbol"], aggregates)

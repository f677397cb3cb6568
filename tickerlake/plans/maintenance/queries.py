"""Entry points that run each maintenance job on a scratch copy of a raw table."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tickerlake import schemas
from tickerlake.operators.dedupe import deduplicate_by_latest_load
from tickerlake.plans.maintenance import jobs
from tickerlake.session import new_scratch_path
from tickerlake.sources.catalog import Warehouse
from tickerlake.sources.stored import StoredTable


def upsert_price_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the vendor's closes and volumes and return the price table with each row's ``action``."""
    table = jobs.get_price_table(spark, new_scratch_path(spark, "prices"))
    table.replace(
        deduplicate_by_latest_load(
            schemas.PRICES.read(spark, data_dir), schemas.BAR_KEY
        )
    )
    return jobs.correct_prices(table, schemas.VENDOR_BARS.read(spark, data_dir))


def delete_delisted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete delisted symbols from the raw prices and return the remaining rows."""
    table = StoredTable(spark, new_scratch_path(spark, "prices"), schemas.PRICES.ddl)
    table.replace(schemas.PRICES.read(spark, data_dir))
    return jobs.delete_delisted(table, schemas.COMPANY.read(spark, data_dir))


def bulk_text_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw company profiles to tab-separated text and reload them. The round trip must be lossless."""
    profiles = schemas.COMPANY.read(spark, data_dir)
    dump_dir = new_scratch_path(spark, "dump")
    return jobs.copy_table_via_text(
        profiles, dump_dir, Warehouse.scratch(spark), "raw", schemas.COMPANY.name
    )

"""Streaming updates to the company history and report tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators.dedupe import first_per_key
from tickerlake.plans.ingest.fundamentals import (
    NEWEST_ANSWER,
    REPORT_PRECEDENCE,
    screen_answers,
)
from tickerlake.plans.ingest.lake import Lake
from tickerlake.plans.ingest.payloads import REPORT_FEEDS, ReportFeed, report_records
from tickerlake.plans.warehouse.dimensions import build_company_history
from tickerlake.plans.warehouse.staging import STAGED_SYMBOL
from tickerlake.schemas import COMPANY, REPORT_KEY, VENDOR_PAYLOADS
from tickerlake.session import (
    checkpoint_dataframe,
    run_in_parallel,
    create_small_dataframe,
)
from tickerlake.sources.stored import MergeOnReadTable
from tickerlake.streaming.landing import Landing


class CompanyHistory:
    """SCD Type 2 company history. Each batch writes only the versions it opens or closes."""

    def __init__(self, spark: SparkSession, path: str, run_time: datetime):
        schema = build_company_history(
            create_small_dataframe(spark, [], COMPANY.ddl), run_time
        ).schema
        self.versions = MergeOnReadTable(
            spark, path, schema.toNullable().toDDL(), ("symbol", "valid_from")
        )
        self.run_time = run_time

    def apply(self, profiles_df: DataFrame) -> None:
        """Merge complete profile loads into their symbols' current versions. Reapplying a load has no effect."""
        symbols_df = profiles_df.selectExpr(f"{STAGED_SYMBOL} AS symbol")
        current_df = checkpoint_dataframe(
            self.versions.read(symbols_df).filter("valid_to IS NULL")
        )
        history_df = build_company_history(profiles_df, self.run_time, current_df)
        current_keys_df = current_df.selectExpr(
            "symbol AS open_symbol", "valid_from AS open_since"
        )
        is_unchanged = F.expr(
            "symbol = open_symbol AND valid_from = open_since AND valid_to IS NULL"
        )
        self.versions.revise(history_df.join(current_keys_df, is_unchanged, "anti"))


def stream_company_history(
    spark: SparkSession,
    landing: Landing,
    path: str,
    run_time: datetime,
    compact: bool = False,
) -> DataFrame:
    """Merge new profile loads into the history at ``path``. Loads must arrive complete and in order."""
    history = CompanyHistory(spark, path, run_time)
    landing.drain(spark, COMPANY, history.apply)
    if compact:
        history.versions.compact()
    return history.versions.read()


class ReportTables:
    """The four report tables and the rejected payload log, stored under one root.

    Rows retain their ``payload_id``, so the latest payload takes precedence regardless of arrival order. Each
    batch is deduplicated and appended without reading the existing reports.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.lake = Lake(spark, root)

    def table(self, feed: ReportFeed) -> MergeOnReadTable:
        """Return the report table for ``feed``."""
        path = f"{self.lake.root}/{feed.endpoint}"
        schema = f"{feed.table.ddl}, payload_id bigint"
        return MergeOnReadTable(
            self.lake.spark, path, schema, REPORT_KEY, NEWEST_ANSWER
        )

    def apply(self, payloads_df: DataFrame) -> None:
        """Upsert a batch of vendor payloads into the report tables and log rejected payloads."""

        def upsert_reports(feed: ReportFeed) -> None:
            reports_df = report_records(
                screen_answers(self.lake, payloads_df, feed.endpoint), feed.table
            )
            self.table(feed).revise(
                first_per_key(reports_df, REPORT_KEY, REPORT_PRECEDENCE).drop(
                    "position"
                )
            )

        run_in_parallel(self.lake.spark, upsert_reports, REPORT_FEEDS)


def stream_reports(
    spark: SparkSession, landing: Landing, root: str, compact: bool = False
) -> ReportTables:
    """Upsert the reports from new vendor payloads into their tables under ``root``."""
    tables = ReportTables(spark, root)
    landing.drain(spark, VENDOR_PAYLOADS, tables.apply)
    if compact:
        run_in_parallel(spark, lambda feed: tables.table(feed).compact(), REPORT_FEEDS)
    return tables

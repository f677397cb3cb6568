"""Build the warehouse layer by layer. Each layer is idempotent, so an interrupted build can be rerun."""

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from tickerlake import schemas
from tickerlake.functions.sql import literal
from tickerlake.operators import data_tests
from tickerlake.operators.reshape import union_all
from tickerlake.plans.warehouse import dimensions, facts, marts, staging
from tickerlake.plans.warehouse.bars import daily_bars
from tickerlake.session import (
    checkpoint_dataframe,
    run_in_parallel,
    create_small_dataframe,
)
from tickerlake.sources.catalog import LOAD_COLUMN, Warehouse

LAYERS = ("staging", "core", "marts", "audit")
HISTORY_TABLE = "company_snapshot_scd2"

RELATIONS = {
    "staging": [view.name for view in staging.VIEWS],
    "core": [
        HISTORY_TABLE,
        "dim_company",
        "dim_date",
        *(fact.name for fact in facts.FACTS),
    ],
    "marts": ["mart_technical_indicators", "mart_earnings_impact"],
}


def register_raw_tables(
    warehouse: Warehouse,
    data_dir: str,
    tables: Iterable[schemas.Table] = schemas.RAW_TABLES,
) -> None:
    """Register the Parquet tables in ``data_dir`` as external tables in the raw layer, without copying data."""
    for table in tables:
        warehouse.attach("raw", table.name, table.ddl, table.path(data_dir))


def build_staging(warehouse: Warehouse, run_time: datetime) -> None:
    """Publish a view over each raw table."""
    run_in_parallel(
        warehouse.spark, lambda view: view.publish(warehouse, run_time), staging.VIEWS
    )


def extend_company_history(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Merge profile loads newer than the watermark into the SCD2 history and return it.

    If the raw table is partitioned by load, earlier partitions are pruned. The watermark is updated after the
    history is written; a failure between the two reprocesses those loads, which is safe as the merge is idempotent.
    """
    history_table = warehouse.stored("core", HISTORY_TABLE)
    loads_df = warehouse.read("raw", schemas.COMPANY.name)
    watermark_table = warehouse.stored(
        "audit",
        f"{HISTORY_TABLE}_progress",
        "last_load timestamp_ntz, last_batch string",
    )
    batch_expr = (
        LOAD_COLUMN if LOAD_COLUMN in loads_df.columns else "CAST(NULL AS STRING)"
    )
    existing_df = history_table.read() if history_table.exists() else None
    if existing_df is not None and (watermark := watermark_table.read().first()):
        loads_df = loads_df.filter(f"load_timestamp > {literal(watermark.last_load)}")
        loads_df = loads_df.filter(
            f"({batch_expr} <= {literal(watermark.last_batch)}) IS NOT TRUE"
        )
    new_watermark = loads_df.selectExpr(
        "max(load_timestamp)", f"max({batch_expr})"
    ).first()
    history_df = warehouse.publish_table(
        "core",
        HISTORY_TABLE,
        dimensions.build_company_history(loads_df, run_time, existing_df),
    )
    if new_watermark[0] is not None:
        watermark_table.replace(
            create_small_dataframe(
                warehouse.spark, [new_watermark], watermark_table.schema
            )
        )
    return history_df


def build_dimensions(warehouse: Warehouse, run_time: datetime) -> None:
    """Update the company history, then rebuild the company and date dimensions."""
    history_df = extend_company_history(warehouse, run_time)
    tables = {
        "dim_company": dimensions.dim_company(history_df),
        "dim_date": dimensions.dim_date(warehouse.spark),
    }
    _publish_tables(warehouse, "core", tables)


def build_facts(warehouse: Warehouse, run_time: datetime) -> None:
    """Rebuild the five fact tables."""
    companies_df = warehouse.read("core", "dim_company")
    tables = {}
    for fact in facts.FACTS:
        staged_df = fact.view.apply(
            warehouse.read("raw", fact.view.source.name), run_time
        )
        tables[fact.name] = fact.for_storage(staged_df, companies_df)
    _publish_tables(warehouse, "core", tables)


def build_marts(warehouse: Warehouse) -> None:
    """Rebuild both marts, computing their shared daily bars only once."""
    companies_df = warehouse.read("core", "dim_company")
    bars_df = checkpoint_dataframe(
        daily_bars(warehouse.read("raw", schemas.PRICES.name)).drop("open_price")
    )
    reactions_df = marts.earnings_reactions(
        warehouse.read("raw", schemas.EARNINGS.name), bars_df, companies_df
    )
    tables = {
        "mart_technical_indicators": marts.technical_indicators(bars_df, companies_df),
        "mart_earnings_impact": marts.earnings_impact(reactions_df),
    }
    _publish_tables(warehouse, "marts", tables)


def build_market_cap(
    warehouse: Warehouse, raw_market_cap_df: DataFrame, companies_df: DataFrame
) -> DataFrame:
    """Rebuild the market cap fact table and its date dimension, and publish the rejected rows for review.

    No vendor feed populates its raw table, so it is not part of the daily build.
    """
    fact = facts.fact_market_cap(raw_market_cap_df, companies_df)
    warehouse.publish_table("audit", "rejected_market_cap", fact.rejected)
    _publish_tables(
        warehouse,
        "core",
        {
            "dim_time": dimensions.dim_time(warehouse.spark),
            "fact_market_cap": fact.rows,
        },
    )
    return warehouse.read("core", "fact_market_cap")


def run_core_tests(
    companies_df: DataFrame, prices_df: DataFrame, dates_df: DataFrame
) -> DataFrame:
    """Run ten data quality tests on the company and date dimensions and the price fact, and return the report."""
    return data_tests.run_tests(
        {
            "dim_company": companies_df,
            "fact_stock_price": prices_df,
            "dim_date": dates_df,
        },
        [
            data_tests.unique("dim_company", "company_key"),
            data_tests.not_null("dim_company", "company_key"),
            data_tests.not_null("dim_company", "symbol"),
            data_tests.unique("fact_stock_price", "stock_price_id"),
            data_tests.not_null("fact_stock_price", "stock_price_id"),
            data_tests.not_null("fact_stock_price", "company_key"),
            data_tests.relationships(
                "fact_stock_price", "company_key", companies_df, "company_key"
            ),
            data_tests.not_null("fact_stock_price", "close_price"),
            data_tests.unique("dim_date", "date_key"),
            data_tests.not_null("dim_date", "date_key"),
        ],
    )


def build_audit(warehouse: Warehouse, run_time: datetime) -> None:
    """Run the data quality tests and publish the results. Failures are for manual review and trigger no rollback."""
    core_dfs = (
        warehouse.read("core", name)
        for name in ("dim_company", "fact_stock_price", "dim_date")
    )
    report_df = run_core_tests(*core_dfs).selectExpr(
        "*", f"{literal(run_time)} AS tested_at"
    )
    warehouse.publish_table("audit", "core_quality_report", report_df)


def build_warehouse(
    warehouse: Warehouse, run_time: datetime, layer: str | None = None
) -> None:
    """Build one layer, or all in dependency order, from the warehouse's raw tables."""
    if layer not in (None, *LAYERS):
        raise ValueError(f"layer must be one of {LAYERS}, not {layer!r}")
    selected_layers = LAYERS if layer is None else (layer,)
    if "staging" in selected_layers:
        build_staging(warehouse, run_time)
    if "core" in selected_layers:
        build_dimensions(warehouse, run_time)
    # Facts and marts depend on the dimensions but not on each other, so they can be built in parallel.
    steps = {
        "core": lambda: build_facts(warehouse, run_time),
        "marts": lambda: build_marts(warehouse),
    }
    run_in_parallel(
        warehouse.spark,
        lambda name: steps[name](),
        [name for name in steps if name in selected_layers],
    )
    if "audit" in selected_layers:
        build_audit(warehouse, run_time)


def list_published_relations(warehouse: Warehouse) -> DataFrame:
    """List each published relation with its layer, kind and ``row_count``, as read through the catalog."""
    return union_all(
        [
            warehouse.read(layer, name).selectExpr(
                f"'{name}' AS relation_name",
                f"'{layer}' AS layer",
                f"'{'view' if layer == 'staging' else 'table'}' AS kind",
                "count(*) AS row_count",
            )
            for layer, names in RELATIONS.items()
            for name in names
        ]
    )


def _publish_tables(
    warehouse: Warehouse, layer: str, tables: Mapping[str, DataFrame]
) -> None:
    run_in_parallel(
        warehouse.spark,
        lambda name: warehouse.publish_table(layer, name, tables[name]),
        tables,
    )

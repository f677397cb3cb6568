"""Command-line interface with one subcommand per job, intended to be called by a scheduler."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tickerlake import schemas
from tickerlake.defaults import HISTORY_FLOOR
from tickerlake.operators.partitioning import bounded_task_count
from tickerlake.plans.forecast.jobs import forecast_from_file, score_next_session
from tickerlake.plans.ingest.daily_run import DATASETS, ingest_datasets, run_daily
from tickerlake.plans.ingest.lake import MODES, Lake
from tickerlake.plans.ingest.raw_load import load_raw, raise_failures
from tickerlake.plans.research.exploration import explore
from tickerlake.plans.research.features import (
    export_features,
    feature_table,
    read_features,
)
from tickerlake.plans.warehouse.bars import build_price_history
from tickerlake.plans.warehouse.build import (
    LAYERS,
    register_raw_tables,
    build_warehouse,
)
from tickerlake.session import get_session
from tickerlake.sources.catalog import Warehouse
from tickerlake.sources.stored import StoredTable
from tickerlake.streaming.fundamentals import stream_company_history, stream_reports
from tickerlake.streaming.landing import Landing
from tickerlake.streaming.prices import stream_indicators, stream_prices

QUERY_PACKAGES = """
    plans.ingest plans.warehouse plans.research plans.forecast plans.maintenance plans.reports plans.quality streaming
""".split()

OPTIONS = {
    "--lake": {"required": True, "help": "root folder of the lake"},
    "--warehouse": {"required": True, "help": "root folder of the warehouse"},
    "--landing": {"required": True, "help": "folder of landed vendor data"},
    "--tickers": {
        "required": True,
        "help": "CSV file of the symbols to keep prices for",
    },
    "--raw": {
        "help": "folder of raw Parquet tables to use instead of the warehouse's own"
    },
    "--features": {"required": True, "help": "folder of the feature CSV files"},
    "--model": {
        "required": True,
        "help": "output folder of an earlier forecast command",
    },
    "--output": {"required": True, "help": "folder for the results"},
    "--checkpoint": {
        "required": True,
        "help": "folder in which the stream records its progress",
    },
    "--datasets": {
        "nargs": "+",
        "choices": DATASETS,
        "default": DATASETS,
        "help": "default: all",
    },
    "--mode": {"choices": MODES, "default": "daily"},
    "--floor": {
        "type": datetime.fromisoformat,
        "default": HISTORY_FLOOR,
        "help": "first day of a backfill",
    },
    "--run-time": {"type": datetime.fromisoformat, "help": "default: now, in UTC"},
    "--layer": {"choices": LAYERS, "help": "default: all, in order"},
    "--save": {
        "help": "new folder to write the result to as Parquet, instead of showing its first rows"
    },
    "--compact": {
        "action": "store_true",
        "help": "compact the stream's tables afterwards",
    },
    "root": {"help": "root folder of a warehouse or a lake"},
    "table": {"help": "a warehouse table as layer.name, or the name of a lake dataset"},
    "kind": {"choices": ("prices", "indicators", "companies", "reports")},
    "name": {"help": "name of a query"},
    "data_dir": {"help": "folder of Parquet tables"},
}


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all built-in query functions, keyed by name."""
    modules = [
        import_module(f"tickerlake.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    warehouse = Warehouse(spark, args.warehouse)
    if args.raw:
        register_raw_tables(warehouse, args.raw)
    else:
        for table in schemas.RAW_TABLES:
            warehouse.attach_loads("raw", table.name, table.ddl)
    return warehouse


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge landed vendor data into the lake."""
    lake = Lake(spark, args.lake)
    ingest_datasets(
        lake,
        args.landing,
        args.tickers,
        args.run_time,
        args.datasets,
        args.mode,
        args.floor,
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the lake's new rows to the raw tables."""
    raise_failures(load_raw(Lake(spark, args.lake), Warehouse(spark, args.warehouse)))


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build and test the warehouse."""
    build_warehouse(_open_warehouse(spark, args), args.run_time, args.layer)


def _daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the daily pipeline: ingest, load and build."""
    run_daily(
        Lake(spark, args.lake),
        Warehouse(spark, args.warehouse),
        args.landing,
        args.tickers,
        args.run_time,
    )


def _features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the feature table as CSV."""
    warehouse = _open_warehouse(spark, args)
    prices = warehouse.read("raw", schemas.PRICES.name)
    price_history = build_price_history(prices, warehouse.read("core", "dim_company"))
    export_features(
        feature_table(price_history),
        args.features,
        bounded_task_count(spark, prices.count()),
    )


def _explore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute and save exploratory statistics for a feature file."""
    StoredTable(spark, f"{args.output}/scorecard").replace(
        explore(spark, args.features, args.output)
    )


def _forecast(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train, save and evaluate the next-close model."""
    forecast_from_file(spark, args.features, args.output)


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Forecast each symbol's next close with a saved model."""
    StoredTable(spark, args.output).replace(
        score_next_session(read_features(spark, args.features), args.model)
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on unprocessed files in the landing zone."""
    landing = Landing(args.landing, args.checkpoint)
    if args.kind == "companies":
        stream_company_history(spark, landing, args.output, args.run_time, args.compact)
    else:
        job = {
            "prices": stream_prices,
            "indicators": stream_indicators,
            "reports": stream_reports,
        }[args.kind]
        job(spark, landing, args.output, args.compact)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a table's small files."""
    layer, _, name = args.table.rpartition(".")
    warehouse = Warehouse(spark, args.root)
    table = (
        warehouse.stored(layer, name)
        if layer
        else StoredTable(spark, f"{args.root}/{name}")
    )
    if not table.exists():
        raise SystemExit(f"no table is stored at {table.path}")
    compaction = warehouse.compact(layer, name) if layer else table.compact()
    print(
        f"{args.table}: {compaction.files_before} files before, {compaction.files_after} after"
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query."""
    queries = available_queries()
    if args.name not in queries:
        raise SystemExit(
            f"no query is named {args.name}; choose from: {', '.join(queries)}"
        )
    result = queries[args.name](spark, args.data_dir)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


COMMANDS = {
    "ingest": (
        _ingest,
        "--lake --landing --tickers --datasets --mode --floor --run-time",
    ),
    "load": (_load, "--lake --warehouse"),
    "build": (_build, "--warehouse --raw --layer --run-time"),
    "daily": (_daily, "--lake --warehouse --landing --tickers --run-time"),
    "features": (_features, "--warehouse --raw --features"),
    "explore": (_explore, "--features --output"),
    "forecast": (_forecast, "--features --output"),
    "score": (_score, "--features --model --output"),
    "stream": (_stream, "kind --landing --checkpoint --output --run-time --compact"),
    "compact": (_compact, "root table"),
    "query": (_query, "name data_dir --save"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(prog="tickerlake")
    subparsers = parser.add_subparsers(required=True)
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(name, help=handler.__doc__)
        for option in options.split():
            subparser.add_argument(option, **OPTIONS[option])
        subparser.set_defaults(
            run=handler, run_time=datetime.now(UTC).replace(tzinfo=None)
        )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickerlake").setLevel(logging.INFO)
    args.run(get_session(), args)

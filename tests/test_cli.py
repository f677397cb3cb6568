"""Tests for the CLI commands, run in the order a scheduler would use, starting from an empty data lake."""

import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from tickerlake.cli import main
from tickerlake.plans.maintenance.jobs import get_price_table
from tickerlake.plans.warehouse.build import list_published_relations
from tickerlake.schemas import TICKERS


def run(command):
    main(command.split())


def test_stream_command(spark, smallest_data_dir, tmp_path):
    path_args = f"--checkpoint {tmp_path}/progress --output {tmp_path}/t"
    run(
        f"stream prices --landing {smallest_data_dir}/raw_prices* {path_args} --compact"
    )
    assert not get_price_table(spark, tmp_path / "t").read().isEmpty()


def test_query_command(spark, smallest_data_dir, capsys):
    run(f"query surprise_buckets {smallest_data_dir}")
    assert "report_count" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="surprise_buckets"):
        run(f"query misspelt {smallest_data_dir}")

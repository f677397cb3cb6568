"""Run the next ingestion on a scratch lake restored from a directory of raw tables and landed vendor data."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickerlake import schemas
from tickerlake.defaults import RUN_TIME
from tickerlake.functions.sql import literal
from tickerlake.operators.reshape import union_all
from tickerlake.session import run_in_parallel, new_scratch_path
from tickerlake.sources.catalog import Warehouse

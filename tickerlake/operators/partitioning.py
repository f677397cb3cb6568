"""Partition sizing by row count.

Spark sizes partitions by compressed bytes. Bars compress so well that a single task can receive millions of them,
and every sort, window and aggregation then buffers them uncompressed.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.sql import quoted
from tickerlake.operators.aggregate import summarise
from tickerlake.session import checkpoint_dataframe

ROWS_PER_TASK = 250_000


def bounded_task_count(spark: SparkSession, row_count: int) -> int | None:
    """Return the number of tasks needed for ``row_count`` rows, or None if the default parallelism is enough."""
    num_tasks = math.ceil(row_count / ROWS_PER_TASK)
    return num_tasks if num_tasks > spark.sparkContext.defaultParallelism else None


def repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by ``keys`` into enough partitions for ``row_count`` rows, unless the default parallelism is enough.

    This replaces the shuffle that a subsequent join, window or aggregation on these keys would add.
    """
    num_partitions = bounded_task_count(rows.sparkSession, row_count)
    if num_partitions is None:
        return rows
    return rows.repartition(num_partitions, *(F.expr(quoted(key)) for key in keys))


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys with more than ``ROWS_PER_TASK`` rows, with the number of partitions each needs in ``_parts``."""
    aggregates = {"_parts": f"CAST(ceil(count(*) / {ROWS_PER_TASK}) AS INT)"}
    return checkpoint_dataframe(summarise(rows, keys, aggregates).filter("_parts > 1"))

"""Table schemas and shared DataFrame helpers for text corpora."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.sql import quoted
from tickerlake.operators.dedupe import first_per_key
from tickerlake.schemas import Table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    ("doc_id",),
)
LABELS = Table(
    "labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"}, ("doc_id",)
)
BENCHMARK = Table("benchmark", {"item_id": "bigint", "text": "string"}, ("item_id",))

# Keeps the broadcast hash table under 100 MB.
MAX_BROADCAST_IDS = 1_000_000


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, as required by cross-document operators.

    Rows with a null id cannot be referenced and are dropped. For duplicate ids, the row whose text sorts last is
    kept. Only the ids are shuffled unless duplicates exist.
    """
    docs_with_id = docs.filter("doc_id IS NOT NULL")
    if docs_with_id.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs_with_id
    nested_df = docs_with_id.selectExpr("doc_id", "struct(*) AS row")
    return first_per_key(nested_df, ["doc_id"], "row.text DESC, to_json(row)").select(
        "row.*"
    )


def estimate_partition_count(docs: DataFrame, partition_bytes: int) -> int:
    """Estimate the partition count for up to about ``partition_bytes`` of text each, with at least one per core."""
    total_bytes = docs.selectExpr(
        "coalesce(sum(octet_length(text)), 0) + 16 * count(*)"
    ).first()[0]
    return max(
        -(-total_bytes // partition_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )


def passthrough_columns(df: DataFrame, output_columns: list[str]) -> list[str]:
    """Return the quoted names of the input columns that do not collide with ``output_columns``."""
    return [quoted(name) for name in df.columns if name.lower() not in output_columns]


def with_struct_fields(df: DataFrame, struct_column: F.Column) -> DataFrame:
    """Add the fields of ``struct_column`` as top-level columns, replacing any with the same name."""
    nested_df = df.select(F.struct("*").alias("row"), struct_column.alias("result"))
    passthrough = passthrough_columns(df, nested_df.schema["result"].dataType.names)
    return nested_df.selectExpr(*(f"row.{name}" for name in passthrough), "result.*")


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialised id table if it is small. Otherwise the join shuffles both sides."""
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def shared(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object and its code with cloudpickle, as executors may not have this library.

    Each Python worker deserialises it once and caches it across tasks.
    """
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)

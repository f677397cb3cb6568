"""Shared classifier utilities: bounded sampling of labelled documents, model persistence, and the sigmoid."""

from io import BytesIO

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.sql import quoted
from tickerlake.llm.corpus import deduplicate_by_id
from tickerlake.llm.scratch import write_table
from tickerlake.operators.aggregate import summarise
from tickerlake.session import create_small_dataframe

_MODEL_SCHEMA = "kind string, npz binary"


def labelled_sample(
    docs: DataFrame, labels_df: DataFrame, label_cols: list[str], max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents, each as a ``doc`` struct with a ``labels`` array of 0/1 values.

    Sampling is deterministic: it takes the documents with the lowest ``draw``, a hash of the id. Conflicting labels
    for a document resolve to 1, and documents with any missing label are excluded.
    """
    merged_labels_df = summarise(
        labels_df,
        ["doc_id"],
        {name: f"max(int(int({quoted(name)}) > 0))" for name in label_cols},
    ).dropna()
    hashed_labels_df = merged_labels_df.select(
        "doc_id",
        F.array(*map(quoted, label_cols)).alias("labels"),
        F.xxhash64("doc_id").alias("draw"),
    )
    doc_structs_df = deduplicate_by_id(docs).selectExpr("doc_id", "struct(*) AS doc")
    return doc_structs_df.join(
        F.broadcast(hashed_labels_df.orderBy("draw").limit(max_rows)), "doc_id"
    )


def write_model(
    spark: SparkSession, path: str, kind: str, **model_arrays: ArrayLike
) -> None:
    """Write a model's arrays as one Parquet row to the new directory ``path``, on any Spark-supported file system."""
    archive = BytesIO()
    np.savez(archive, **model_arrays)
    write_table(
        create_small_dataframe(spark, [(kind, archive.getvalue())], _MODEL_SCHEMA), path
    )


def read_model(spark: SparkSession, path: str, kind: str) -> dict[str, np.ndarray]:
    """Read a saved model's arrays. Unpickling is disabled, so a model file cannot execute code."""
    row = spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
    if row is None or row.kind != kind:
        raise ValueError(f"{path} does not hold a {kind}")
    return dict(np.load(BytesIO(row.npz), allow_pickle=False))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)

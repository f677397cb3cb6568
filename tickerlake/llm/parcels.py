"""Batched lookups of corpus-wide statistics for every word, window or shingle, without a Spark row per key.

Documents are hash-partitioned by id into *blocks* of bounded size, and keys into the same number of *buckets*.
A block sends each bucket one row, a *message*, containing arrays of its distinct keys. The bucket receives all
requests for its keys and responds with arrays in the same order. Both exchanges are ordinary ``groupBy`` shuffles.

A block requests each key once, however often it occurs, so even a hot key found in a third of all documents costs
its bucket at most one entry per block. Blocks and messages do not depend on the input row order, so a retried task
sends the same messages.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm import arrays

BLOCK_BYTES = 8 << 20


def schema(*columns: str) -> str:
    """Return the DDL schema for messages with the given binary payload columns."""
    return ", ".join(
        ["receiver int", "sender int", *(f"{name} binary" for name in columns)]
    )


def assign_blocks(docs: DataFrame, n_blocks: int, *columns: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and the ``columns`` expressions, with each document's block id as ``receiver``."""
    return docs.selectExpr(
        f"int(pmod(xxhash64(doc_id), {n_blocks})) AS receiver",
        "bigint(doc_id)",
        "text",
        *columns,
    )


def apply_per_receiver(
    func: Callable[..., pa.Table],
    output_schema: str,
    df: DataFrame,
    *message_dfs: DataFrame,
) -> DataFrame:
    """Call ``func`` with each receiver's id, its rows in ``df`` and, if given, its messages in ``message_dfs``."""
    if not message_dfs:
        return df.groupBy(F.col("receiver")).applyInArrow(
            lambda key, group: func(key[0].as_py(), group), output_schema
        )
    messages = message_dfs[0]
    for message_df in message_dfs[1:]:
        messages = messages.unionByName(message_df, allowMissingColumns=True)
    cogrouped = df.groupBy(F.col("receiver")).cogroup(
        messages.groupBy(F.col("receiver"))
    )
    return cogrouped.applyInArrow(
        lambda key, left, right: func(key[0].as_py(), left, right), output_schema
    )


def apply_per_row(
    func: Callable[[int, pa.Table], pa.Table], output_schema: str, df: DataFrame
) -> DataFrame:
    """Like :func:`apply_per_receiver`, but without a shuffle, for inputs with one row per receiver."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, receiver in enumerate(batch["receiver"].to_pylist()):
                yield from func(receiver, pa.table(batch.slice(row, 1))).to_batches()

    return df.mapInArrow(process_batches, output_schema)


def hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map each hash to a bucket by its upper 32 bits, so sorted hashes give sorted bucket ids."""
    return (hashes >> 32) * np.uint64(n_buckets) >> 32


def build_messages(sender: int, buckets: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Split arrays into one message per receiver. ``buckets`` holds each entry's receiver, in ascending order."""
    run_starts = np.flatnonzero(arrays.run_start_mask(buckets))
    offsets = np.append(run_starts, len(buckets))
    headers = {
        "receiver": buckets[run_starts].astype(np.int32),
        "sender": np.full(len(run_starts), sender, np.int32),
    }
    return pa.table(
        headers
        | {name: arrays.to_binary(values, offsets) for name, values in columns.items()}
    )


def build_state_message(owner: int, **columns: np.ndarray) -> pa.Table:
    """Build one self-addressed message that holds a block's or bucket's state as whole arrays."""
    headers = dict.fromkeys(["receiver", "sender"], pa.array([owner], pa.int32()))
    return pa.table(
        headers | {name: [values.tobytes()] for name, values in columns.items()}
    )


def concat_messages(*tables: pa.Table) -> pa.Table:
    """Concatenate message tables with different schemas, filling missing columns with nulls."""
    return pa.concat_tables(tables, promote_options="default")


class Inbox:
    """One receiver's messages, sorted by sender so that responses align with the request arrays it sent."""

    def __init__(self, messages: pa.Table):
        self._parcels = messages.sort_by("sender")

    def read(self, column: str, dtype: DTypeLike) -> np.ndarray:
        return arrays.from_binary(self._parcels[column], dtype)[0]

    def senders(self, column: str, dtype: DTypeLike) -> np.ndarray:
        """Return the sender of each entry in a column. Pass the result to :func:`build_messages` to respond."""
        _, offsets = arrays.from_binary(self._parcels[column], dtype)
        return np.repeat(self._parcels["sender"].to_numpy(), np.diff(offsets))

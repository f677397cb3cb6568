"""Read and write a tokenised corpus in parallel as entropy-coded files.

The output directory contains three Parquet tables:

``blocks``       One row per block of whole documents, sorted by ``doc_id`` across the numbered ``part`` partitions:
                 the document ids and lengths, and the :mod:`tickerlake.llm.rans` stream and checkpoints.
``frequencies``  The frequency table used to encode all blocks, computed over every token in the corpus.
``parts``        The starting token offset of each partition. Written last, so output without it is incomplete.

Spark writes and commits the files, so any file system works and task retries do not produce duplicates.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm import arrays, rans
from tickerlake.llm.corpus import deduplicate_by_id, estimate_partition_count, shared
from tickerlake.llm.scratch import Scratch, write_table
from tickerlake.llm.tokens import TOKENISE_BATCH_BYTES, Encoder
from tickerlake.llm.words import slice_by_bytes
from tickerlake.session import create_small_dataframe

PART_BYTES = 32 << 20

_HEADER_SCHEMA = "part int, position bigint, first_doc_id bigint, last_doc_id bigint, doc_ids binary, lengths binary"
_ENCODED_SCHEMA = "stream binary, checkpoints array<struct<states: binary, word: bigint, crc32: bigint>>"
_CHECKPOINT_TYPE = pa.struct(
    {"states": pa.binary(), "word": pa.int64(), "crc32": pa.int64()}
)
_FREQUENCIES_SCHEMA = "id bigint, frequency bigint"
_PARTITIONS_SCHEMA = "part int, part_start bigint"


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary_path: str,
    end_id: int,
    part_bytes: int = PART_BYTES,
) -> None:
    """Tokenise every text, append ``end_id`` to each, and write the token ids to the new directory ``path``.

    A null or empty text encodes to just ``end_id``, and a very long text produces a larger block. Rows are
    deduplicated with :func:`deduplicate_by_id`, columns other than ``doc_id`` and ``text`` are ignored, and empty
    input produces a directory with no blocks.
    """
    spark = docs.sparkSession
    texts_df = deduplicate_by_id(docs.selectExpr("bigint(doc_id) AS doc_id", "text"))
    sorted_df = texts_df.repartitionByRange(
        estimate_partition_count(texts_df, part_bytes), "doc_id"
    ).sortWithinPartitions("doc_id")
    tokenise = partial(
        _tokenise_blocks, shared(spark, Encoder(vocabulary_path)), end_id
    )
    with Scratch(spark) as scratch:
        partitioned_df = sorted_df.withColumn("part", F.spark_partition_id())
        tokenised_df = scratch.keep(
            partitioned_df.mapInArrow(
                tokenise, f"{_HEADER_SCHEMA}, size bigint, ids binary, counts binary"
            )
        )
        counts_df = (
            tokenised_df.select("counts")
            .mapInArrow(_sum_token_counts, _FREQUENCIES_SCHEMA)
            .groupBy("id")
            .sum("frequency")
        )
        table = rans.FrequencyTable.from_counts(_collect_by_token_id(counts_df))
        encoded_df = tokenised_df.drop("counts").mapInArrow(
            partial(_encode_blocks, shared(spark, table)),
            f"{_HEADER_SCHEMA}, {_ENCODED_SCHEMA}",
        )
        write_table(
            encoded_df.sortWithinPartitions("part", "position"),
            f"{path}/blocks",
            "part",
        )
        partition_sizes = dict(
            sorted(tokenised_df.groupBy("part").sum("size").collect())
        )

    frequencies_df = create_small_dataframe(
        spark, enumerate(table.frequencies.tolist()), _FREQUENCIES_SCHEMA
    )
    write_table(frequencies_df.coalesce(1), f"{path}/frequencies")
    partition_offsets = zip(
        partition_sizes, accumulate(partition_sizes.values(), initial=0), strict=False
    )
    write_table(
        create_small_dataframe(spark, partition_offsets, _PARTITIONS_SCHEMA).coalesce(
            1
        ),
        f"{path}/parts",
    )


def read_token_files(
    spark: SparkSession, path: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Decode and verify the files, returning ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. If ``between`` gives an inclusive ``doc_id`` range, only
    the segments containing those documents are decoded.
    """
    offsets_df = spark.read.schema(_PARTITIONS_SCHEMA).parquet(f"{path}/parts")
    table = rans.FrequencyTable(
        _collect_by_token_id(
            spark.read.schema(_FREQUENCIES_SCHEMA).parquet(f"{path}/frequencies")
        )
    )
    blocks_df = spark.read.schema(f"{_HEADER_SCHEMA}, {_ENCODED_SCHEMA}").parquet(
        f"{path}/blocks"
    )
    if between:
        blocks_df = blocks_df.filter(
            (F.col("last_doc_id") >= between[0]) & (F.col("first_doc_id") <= between[1])
        )
    decoded_df = blocks_df.mapInArrow(
        partial(_decode_blocks, shared(spark, table), between),
        "part int, doc_id bigint, position bigint, n_tokens bigint, ids binary",
    )
    # Safe to broadcast: one 12-byte row per partition is under 40 MB for 100 TB of text.
    joined_df = decoded_df.join(F.broadcast(offsets_df), "part")
    return joined_df.selectExpr(
        "doc_id", "part_start + position AS start", "n_tokens", "ids"
    )


def _collect_by_token_id(df: DataFrame) -> np.ndarray:
    """Collect (token id, value) rows into a dense array indexed by id. Its size is bounded by the vocabulary."""
    ids, values = (column.to_numpy() for column in df.toArrow().columns)
    dense = np.zeros(ids.max(initial=0) + 1, np.int64)
    dense[ids] = values
    return dense


def _tokenise_blocks(
    encoder: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    position = 0
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"], TOKENISE_BATCH_BYTES):
            doc_ids = batch["doc_id"][chunk].to_numpy()
            ids, offsets = encoder.value.encode(batch["text"][chunk], end_id)
            yield pa.record_batch(
                {
                    "part": batch["part"][:1],
                    "position": [position],
                    "first_doc_id": doc_ids[:1],
                    "last_doc_id": doc_ids[-1:],
                    "doc_ids": [doc_ids.astype("<i8").tobytes()],
                    "lengths": [np.diff(offsets).astype("<u4").tobytes()],
                    "size": [len(ids)],
                    "ids": [ids.astype(np.min_scalar_type(ids.max())).tobytes()],
                    "counts": [np.bincount(ids).astype(np.uint32).tobytes()],
                }
            )
            position += len(ids)


def _sum_token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(0, np.int64)
    for batch in batches:
        for packed_counts in batch["counts"]:
            counts = np.frombuffer(packed_counts.as_buffer(), np.uint32)
            totals = np.pad(totals, (0, max(len(counts) - len(totals), 0)))
            totals[: len(counts)] += counts
    yield pa.record_batch(
        {"id": np.flatnonzero(totals), "frequency": totals[totals > 0]}
    )


def _encode_blocks(
    table: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        headers = batch.drop_columns(["size", "ids"])
        for row_index, n_tokens in enumerate(batch["size"].to_pylist()):
            id_buffer = batch["ids"][row_index].as_buffer()
            stream, checkpoints = rans.encode(
                np.frombuffer(id_buffer, f"u{len(id_buffer) // n_tokens}"), table.value
            )
            encoded = headers.slice(row_index, 1).append_column(
                "stream", pa.array([stream])
            )
            yield encoded.append_column(
                "checkpoints", pa.array([checkpoints], pa.list_(_CHECKPOINT_TYPE))
            )


def _decode_blocks(
    table: Broadcast, between: tuple[int, int] | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in (row for batch in batches for row in batch.to_pylist()):
        doc_ids = np.frombuffer(block["doc_ids"], "<i8")
        offsets = arrays.lengths_to_offsets(np.frombuffer(block["lengths"], "<u4"))
        min_doc_id, max_doc_id = between or (doc_ids[0], doc_ids[-1])
        start = np.searchsorted(doc_ids, min_doc_id)
        stop = np.searchsorted(doc_ids, max_doc_id, "right")
        checkpoints = [rans.Checkpoint(**fields) for fields in block["checkpoints"]]
        token_range = range(offsets[start], offsets[stop])
        ids = rans.decode(
            block["stream"], checkpoints, int(offsets[-1]), table.value, token_range
        )
        yield pa.record_batch(
            {
                "part": np.full(stop - start, block["part"], np.int32),
                "doc_id": doc_ids[start:stop],
                "position": block["position"] + offsets[start:stop],
                "n_tokens": np.diff(offsets[start : stop + 1]),
                "ids": arrays.to_binary(
                    ids, offsets[start : stop + 1] - offsets[start]
                ),
            }
        )

"""Harmonic packing of tokenised documents into training sequences.

See Lee and Lee, "A simple on-line bin-packing algorithm" (1985). A chunk longer than ``capacity / (k + 1)`` and no
longer than ``capacity / k`` is in size class ``k``, and a sequence of that class holds exactly ``k`` chunks. This
needs no search and no knowledge of other sequences, so each task packs its own partition without a shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.corpus import deduplicate_by_id, shared
from tickerlake.llm.tokens import TOKENISE_BATCH_BYTES, Encoder
from tickerlake.llm.words import slice_by_bytes

ID_BYTES = 4

_CHUNK_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_SEQUENCES_PER_BATCH = 512


class TokenChunk(NamedTuple):
    """A contiguous span of tokens from one document."""

    doc_id: int
    start: int
    length: int
    ids: bytes
    doc_tokens: int


@dataclass(frozen=True)
class Harmonic:
    """Splits documents into chunks and packs them into sequences by size class.

    Chunks of class ``classes`` and above are short enough to be packed together in arrival order (next-fit). A
    document is split if it would leave more than ``tolerance`` of its slot empty. With a tolerance of 1, documents
    are split only at ``capacity``.
    """

    capacity: int = 2048
    classes: int = 32
    tolerance: float = 0.04

    def cuts(self, n_tokens: int) -> Iterator[tuple[int, int]]:
        """Yield the start and length of each chunk. A shortened chunk exactly fills a slot of the next size class."""
        start = 0
        while start < n_tokens:
            length = min(n_tokens - start, self.capacity)
            k = self.capacity // length
            if k < self.classes and length < (1 - self.tolerance) * (
                self.capacity // k
            ):
                length = self.capacity // (k + 1)
            yield start, length
            start += length

    def sequences(self, chunks: Iterable[TokenChunk]) -> Iterator[list[TokenChunk]]:
        """Fill one open sequence per size class, yielding each once it is complete."""
        open_sequences: dict[int, list[TokenChunk]] = defaultdict(list)
        short_chunk_tokens = 0
        for chunk in chunks:
            k = min(self.capacity // chunk.length, self.classes)
            if k == self.classes:
                if short_chunk_tokens + chunk.length > self.capacity:
                    yield open_sequences.pop(k)
                    short_chunk_tokens = 0
                short_chunk_tokens += chunk.length
            open_sequences[k].append(chunk)
            if k < self.classes and len(open_sequences[k]) == k:
                yield open_sequences.pop(k)
        yield from self._merged(
            chunk for pending in open_sequences.values() for chunk in pending
        )

    def _merged(self, chunks: Iterable[TokenChunk]) -> list[list[TokenChunk]]:
        """Repack the remaining chunks with first-fit decreasing, to avoid padding each open sequence."""
        sequences: list[list[TokenChunk]] = []
        for chunk in sorted(chunks, key=lambda chunk: -chunk.length):
            candidates = (
                seq
                for seq in sequences
                if sum(c.length for c in seq) + chunk.length <= self.capacity
            )
            if sequence := next(candidates, None):
                sequence.append(chunk)
            else:
                sequences.append([chunk])
        return sequences


def pack_documents(
    docs: DataFrame, vocabulary: str, end_id: int, rules: Harmonic = Harmonic()
) -> DataFrame:
    """Tokenise every text, append ``end_id``, and assign each token to exactly one chunk of one sequence.

    Returns one row per chunk: ``doc_id``, its ``start`` in the document, ``length``, ``ids`` as little-endian unsigned
    32-bit integers, ``doc_tokens``, ``sequence_id`` (unique, not consecutive) and the ``offset`` in that sequence.
    A null or empty text produces only ``end_id``, and a very long text fills whole sequences first. Rows are
    deduplicated with :func:`deduplicate_by_id`, other columns are ignored, and empty input returns no rows.
    """
    texts = deduplicate_by_id(docs.selectExpr("bigint(doc_id) AS doc_id", "text"))
    pack = partial(
        _pack_sequences, shared(docs.sparkSession, Encoder(vocabulary)), end_id, rules
    )
    # Sort each partition so that a retried task produces the same sequences.
    return (
        texts.sortWithinPartitions("doc_id")
        .withColumn("part", F.spark_partition_id())
        .mapInArrow(pack, _CHUNK_SCHEMA)
    )


def assemble_sequences(chunks: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per sequence: ``ids`` padded to ``capacity``, ``n_tokens``, and the ``offsets`` of its chunks."""
    grouped = chunks.groupBy("sequence_id").agg(
        F.expr("array_sort(collect_list(struct(offset, ids))) AS pieces"),
        F.expr("sum(length) AS n_tokens"),
    )
    concat_expr = "aggregate(pieces.ids, X'', (before, ids) -> concat(before, ids))"
    padding = f"X'{pad_id.to_bytes(ID_BYTES, 'little').hex()}'"
    return grouped.selectExpr(
        "sequence_id",
        f"rpad({concat_expr}, {capacity * ID_BYTES}, {padding}) AS ids",
        "n_tokens",
        "pieces.offset offsets",
    )


def _tokenise_into_chunks(
    encoder: Broadcast, end_id: int, rules: Harmonic, batches: Iterator[pa.RecordBatch]
) -> Iterator[TokenChunk]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], TOKENISE_BATCH_BYTES):
            ids, offsets = encoder.value.encode(batch["text"][row_slice], end_id)
            for row, doc_id in enumerate(batch["doc_id"][row_slice].to_pylist()):
                tokens = ids[offsets[row] : offsets[row + 1]].astype("<u4", copy=False)
                for start, length in rules.cuts(len(tokens)):
                    yield TokenChunk(
                        doc_id,
                        start,
                        length,
                        tokens[start : start + length].tobytes(),
                        len(tokens),
                    )


def _pack_sequences(
    encoder: Broadcast, end_id: int, rules: Harmonic, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    sequences = rules.sequences(
        _tokenise_into_chunks(encoder, end_id, rules, chain([first_batch], batches))
    )
    for sequence_batch in batched(
        enumerate(sequences, first_batch["part"][0].as_py() << 32), _SEQUENCES_PER_BATCH
    ):
        rows = []
        for sequence_id, sequence in sequence_batch:
            offset = 0
            for chunk in sequence:
                rows.append((*chunk, sequence_id, offset))
                offset += chunk.length
        yield pa.record_batch(
            list(map(pa.array, zip(*rows, strict=True))),
            [*TokenChunk._fields, "sequence_id", "offset"],
        )

"""Detect and remove benchmark contamination in training documents.

The hashes of all benchmark n-grams are broadcast, so the documents are scanned without a shuffle.
Each candidate match is then verified word by word to rule out false positives from hash collisions.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm import arrays
from tickerlake.llm.arrays import HashSet
from tickerlake.llm.corpus import passthrough_columns, shared, with_struct_fields
from tickerlake.llm.scratch import stored
from tickerlake.llm.words import (
    NON_ALPHANUMERIC,
    SPANS_TYPE,
    Words,
    positions_to_spans,
    text_udf,
    window_hashes,
)

WINDOW = 10

# Maximum bytes of benchmark text per broadcast. The index uses about fifteen times as much memory.
BROADCAST_BYTES = 8 << 20

_FINDINGS_SCHEMA = f"n_words bigint, n_hit bigint, hit_spans {SPANS_TYPE}, new_items array<string>, cut_text string"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Flag the words covered by any n-gram of ``window`` words that also appears in a benchmark item.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lower-cased. An item shorter than
    ``window`` is treated as a single n-gram, and an item with no words matches nothing.

    Adds ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids`` (sorted strings) and ``clean_text`` (the text with
    flagged words removed), replacing columns of the same names. Null text has no words, and duplicate rows get
    identical results. Items with a null id still flag words but are omitted from ``item_ids``. Either input may
    be empty.

    A benchmark larger than ``broadcast_bytes`` is split into shards of about that size, with one scan per shard.
    """
    items = (
        benchmark.selectExpr("string(item_id) AS item_id", "text")
        .filter("text IS NOT NULL")
        .distinct()
    )
    num_shards = (
        items.selectExpr("sum(octet_length(text) + 16)").first()[0] or 0
    ) // broadcast_bytes + 1
    annotated = docs.select(
        F.struct("*").alias("doc"),
        F.array().cast(SPANS_TYPE).alias("hit_spans"),
        F.array().alias("item_ids"),
    )
    for shard in range(num_shards):
        index = _BenchmarkIndex(
            items.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard
            ).toArrow(),
            window,
        )
        scan_udf = text_udf(
            partial(_scan_for_contamination, shared(docs.sparkSession, index)),
            _FINDINGS_SCHEMA,
        )
        annotated = with_struct_fields(
            stored(annotated) if shard else annotated, scan_udf("doc.text", "hit_spans")
        )
        annotated = annotated.withColumn(
            "item_ids",
            F.array_sort(F.array_union("item_ids", F.array_compact("new_items"))),
        )

    output_columns = ["n_words", "n_hit", "hit_spans", "item_ids", "clean_text"]
    passthrough = (f"doc.{name}" for name in passthrough_columns(docs, output_columns))
    return annotated.withColumn(
        "clean_text", F.coalesce("cut_text", "doc.text")
    ).selectExpr(*passthrough, *output_columns)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Drop rows that contain a benchmark n-gram, leaving the rest unchanged."""
    annotated = find_contamination(
        docs.selectExpr("text", "struct(*) AS row"), benchmark, window
    )
    return annotated.filter("n_hit = 0").select("row.*")


def cut_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Remove contaminated spans from ``text``, keeping all rows."""
    annotated = find_contamination(
        docs.selectExpr("text", "struct(*) AS row"), benchmark, window
    )
    return annotated.select(
        F.col("row").withField("text", F.col("clean_text")).alias("row")
    ).select("row.*")


class _NgramTable(NamedTuple):
    """Distinct n-grams of one length, sorted by hash, with their word ids and the items that contain them."""

    hashes: HashSet
    words: np.ndarray
    items: np.ndarray
    item_offsets: np.ndarray


class _BenchmarkIndex:
    """Inverted index from n-grams to benchmark items, with one table per n-gram length."""

    def __init__(self, items: pa.Table, window: int):
        words = _normalise_words(items["text"])
        encoded_words = words.spelled(np.arange(len(words.starts))).dictionary_encode()
        hashes = words.hashes()
        word_ids = encoded_words.indices.to_numpy()
        lengths = np.minimum(words.counts, window)
        self.item_ids = items["item_id"].combine_chunks()
        self.vocabulary = encoded_words.dictionary
        self.windows: dict[int, _NgramTable] = {}
        for length in np.unique(lengths[lengths > 0]).tolist():
            counts = np.where(lengths == length, words.counts - length + 1, 0)
            starts = arrays.ranges(words.offsets[:-1], counts)
            item_indices = arrays.offsets_to_row_indices(
                arrays.lengths_to_offsets(counts)
            )
            ngram_hashes = window_hashes(hashes, length)[starts]
            ngrams = np.lib.stride_tricks.sliding_window_view(word_ids, length)[starts]
            order = np.lexsort((*ngrams.T, ngram_hashes))
            group_starts = np.flatnonzero(arrays.run_start_mask(*ngrams[order].T))
            first_rows = order[group_starts]
            self.windows[length] = _NgramTable(
                HashSet(ngram_hashes[first_rows]),
                ngrams[first_rows],
                item_indices[order],
                np.append(group_starts, len(order)),
            )

    def occurrences(
        self, words: Words, hashes: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the document index, starting word position and n-gram index of every verified match."""
        table = self.windows[length]
        starts, matches = table.hashes.find(window_hashes(hashes, length))
        doc_indices = np.searchsorted(words.offsets, starts, "right") - 1
        candidates = np.flatnonzero(
            arrays.interval_mask(starts, starts + length, len(hashes))
        )
        word_ids = np.empty(len(hashes), np.int32)
        word_ids[candidates] = (
            pc.index_in(words.spelled(candidates), self.vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        verified = (
            word_ids[starts[:, None] + np.arange(length)] == table.words[matches]
        ).all(axis=1)
        verified &= starts + length <= words.offsets[doc_indices + 1]
        return doc_indices[verified], starts[verified], matches[verified]


def _normalise_words(texts: arrays.ArrowColumn) -> Words:
    return Words.of(texts, NON_ALPHANUMERIC, lower=True)


def _scan_for_contamination(
    benchmark: Broadcast, texts: pa.Array, earlier_spans: pa.Array
) -> pa.Array:
    index = benchmark.value
    words = _normalise_words(texts)
    hashes = words.hashes()
    hit_mask = words.marked(earlier_spans)
    doc_item_pairs = [np.empty((2, 0), np.int64)]
    for length, table in index.windows.items():
        doc_indices, starts, matches = index.occurrences(words, hashes, length)
        hit_mask[starts[:, None] + np.arange(length)] = True
        doc_indices, matches = np.unique([doc_indices, matches], axis=1)
        item_starts = table.item_offsets[matches]
        counts = table.item_offsets[matches + 1] - table.item_offsets[matches]
        doc_item_pairs.append(
            np.stack(
                [
                    np.repeat(doc_indices, counts),
                    table.items[arrays.ranges(item_starts, counts)],
                ]
            )
        )

    doc_indices, item_indices = np.unique(np.hstack(doc_item_pairs), axis=1)
    n_hit = arrays.row_sums(hit_mask, words.offsets)
    findings = {
        "n_words": words.counts,
        "n_hit": n_hit,
        "hit_spans": positions_to_spans(np.flatnonzero(hit_mask), words.offsets),
        "new_items": arrays.to_lists(
            index.item_ids.take(item_indices),
            np.searchsorted(doc_indices, np.arange(len(texts) + 1)),
        ),
        "cut_text": pc.if_else(n_hit > 0, words.without(hit_mask), None),
    }
    return pa.record_batch(findings).to_struct_array()

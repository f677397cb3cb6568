"""Find passages duplicated across documents by doubling the window length at each level.

A window of words can occur in two documents only if both its halves do. All short windows are therefore compared first,
and only the duplicates are extended to twice the length, until no candidates remain. Only the first level processes
every word. It shuffles four bytes per window, and a hash collision there only passes an extra candidate to the next
level. Later levels retain only the words covered by their candidates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm import arrays, parcels
from tickerlake.llm.arrays import GOLDEN_RATIO_64, Groups
from tickerlake.llm.corpus import (
    deduplicate_by_id,
    passthrough_columns,
    estimate_partition_count,
    with_struct_fields,
)
from tickerlake.llm.parcels import BLOCK_BYTES, Inbox
from tickerlake.llm.scratch import Scratch, stored
from tickerlake.llm.words import (
    SPANS_TYPE,
    Words,
    positions_to_spans,
    text_udf,
    window_hashes,
    window_starts,
    word_hashes,
)
from tickerlake.operators.aggregate import summarise

WINDOW = 13
INITIAL_WINDOW_LENGTH = 4

_STATE_SCHEMA = (
    parcels.schema("doc_ids", "offsets", "places", "hashes", "starts")
    + ", alive boolean, holders array<bigint>"
)


def remove_repeats(
    docs: DataFrame,
    window: int = WINDOW,
    initial_length: int = INITIAL_WINDOW_LENGTH,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove from ``text`` every run of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. Matching uses the original input, so the
    earliest document keeps its passage, and repeats within one document are kept. Doubling stops at ``window``,
    whose halves may overlap: any longer duplicate is already covered by windows of that length. The last level
    compares 64-bit fingerprints within bounded-size buckets, with an error rate of about one window in 10^13.

    Adds ``n_words``, ``n_removed`` and ``removed_spans``, replacing existing columns of those names. Each word is
    removed with its trailing whitespace; unaffected, empty and null texts are returned unchanged. Input rows are
    first deduplicated with :func:`deduplicate_by_id`, and an empty input produces an empty result.
    """
    docs = deduplicate_by_id(docs)
    n_blocks = estimate_partition_count(docs, block_bytes)
    with Scratch(docs.sparkSession) as scratch:
        *_, (_, final_state_df) = _run_levels(
            docs, n_blocks, min(initial_length, window), window, scratch
        )
        spans_df = stored(
            parcels.apply_per_row(
                _covered_spans,
                f"doc_id long, spans {SPANS_TYPE}",
                final_state_df.drop("hashes"),
            )
        )

    joined_df = docs.selectExpr("doc_id", "struct(*) AS doc").join(
        spans_df.hint("shuffle_hash"), "doc_id", "left"
    )
    annotated_df = joined_df.withColumn("removed_spans", F.coalesce("spans", F.array()))
    cleaned_df = with_struct_fields(
        annotated_df,
        text_udf(_remove_spans, "n_words long, n_removed long, text string")(
            "doc.text", "removed_spans"
        ),
    )
    added_columns = ["n_words", "n_removed", "removed_spans"]
    updated_df = cleaned_df.withColumn(
        "doc", F.col("doc").withField("text", F.coalesce("text", "doc.text"))
    )
    return updated_df.selectExpr(
        *(f"doc.{name}" for name in passthrough_columns(docs, added_columns)),
        *added_columns,
    )


def find_longest_repeats(
    docs: DataFrame, initial_length: int = 8, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the longest window ``length`` that each document shares with another, doubling from ``initial_length``.

    Documents with no shared window are omitted. The longest shared passage is shorter than twice ``length``. Doubling
    continues until no candidates remain, and since every level is reported, all levels use 64-bit fingerprints.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    with Scratch(docs.sparkSession) as scratch:
        levels = _run_levels(
            docs,
            estimate_partition_count(docs, block_bytes),
            initial_length,
            None,
            scratch,
        )
        matches = (
            state_df.selectExpr("explode(holders) AS doc_id", f"{length}L AS length")
            for length, state_df in levels
        )
        return stored(
            summarise(
                reduce(DataFrame.union, matches), ["doc_id"], {"length": "max(length)"}
            )
        )


@dataclass(frozen=True)
class _Candidates:
    """The windows in one block that may still be duplicates.

    ``offsets`` marks the document boundaries in the block's words, in ascending id order. ``places`` and ``hashes``
    hold the position and hash of each word covered by a candidate, and ``starts`` indexes each candidate's first word
    in those arrays.
    """

    doc_ids: np.ndarray
    offsets: np.ndarray
    places: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, length: int) -> "_Candidates":
        """Build candidates from every window in a block's documents, or load the remaining ones from saved state."""
        if "text" in block.column_names:
            block = block.sort_by("doc_id")
            hashes, offsets = word_hashes(block["text"], lower=False)
            positions = np.arange(len(hashes))
            return cls(
                block["doc_id"].to_numpy(),
                offsets,
                positions,
                hashes,
                window_starts(offsets, length),
            )
        state = Inbox(block)
        doc_ids = state.read("doc_ids", np.int64)
        offsets = state.read("offsets", np.int64)
        return cls(
            doc_ids,
            offsets,
            _read_set_bit_indices(state, "places"),
            state.read("hashes", np.uint64),
            _read_set_bit_indices(state, "starts"),
        )

    def word_holders(self) -> np.ndarray:
        return np.repeat(
            self.doc_ids, np.diff(np.searchsorted(self.places, self.offsets))
        )

    def extended(
        self, block_id: int, is_duplicate: np.ndarray, length: int, next_length: int
    ) -> pa.Table:
        """Build the next state from the windows of ``next_length`` words that start and end with a duplicate window."""
        word_doc_ids = self.word_holders()
        step = next_length - length
        start_mask = np.zeros(len(self.hashes) + step, bool)
        start_mask[self.starts[is_duplicate]] = True
        starts = np.flatnonzero(start_mask[: len(self.hashes)] & start_mask[step:])
        is_contiguous = self.places[starts + step] - self.places[starts] == step
        starts = starts[
            is_contiguous & (word_doc_ids[starts + step] == word_doc_ids[starts])
        ]
        is_covered = arrays.interval_mask(
            starts, starts + next_length, len(self.hashes)
        )
        state = parcels.build_state_message(
            block_id,
            doc_ids=self.doc_ids,
            offsets=self.offsets,
            places=np.packbits(np.bincount(self.places[is_covered])),
            hashes=self.hashes[is_covered],
            starts=np.packbits(
                np.bincount(starts, minlength=len(is_covered))[is_covered]
            ),
        )
        state = state.append_column("alive", [[len(starts) > 0]])
        return state.append_column(
            "holders",
            pa.array(
                [np.unique(word_doc_ids[self.starts[is_duplicate]])],
                pa.list_(pa.int64()),
            ),
        )


@dataclass(frozen=True)
class _FilterLevel:
    """A level that finds candidates occurring in more than one document."""

    length: int
    longer: int
    buckets: int
    width: type[np.unsignedinteger]

    question = ("fingerprint",)

    def grouped(self, block: pa.Table) -> tuple[_Candidates, Groups]:
        candidates = _Candidates.of(block, self.length)
        return candidates, Groups.of(
            window_hashes(candidates.hashes, self.length)[candidates.starts]
        )

    def ask(self, block_id: int, block: pa.Table) -> pa.Table:
        _, windows = self.grouped(block)
        bucket_ids = parcels.hash_to_bucket(windows.keys, self.buckets)
        return parcels.build_messages(
            block_id, bucket_ids, fingerprint=windows.keys.astype(self.width)
        )

    def answer(self, bucket_id: int, requests: pa.Table) -> pa.Table:
        inbox = Inbox(requests)
        windows = Groups.of(inbox.read("fingerprint", self.width) * GOLDEN_RATIO_64)
        return parcels.build_messages(
            bucket_id,
            inbox.senders("fingerprint", self.width),
            found=windows.spread(windows.sizes > 1),
        )

    def found_in_block(self, windows: Groups, in_later_doc: np.ndarray) -> np.ndarray:
        return windows.spread(windows.reduce(in_later_doc, np.logical_or))

    def advance(self, block_id: int, block: pa.Table, responses: pa.Table) -> pa.Table:
        candidates, windows = self.grouped(block)
        window_doc_ids = candidates.word_holders()[candidates.starts]
        in_later_doc = window_doc_ids > windows.spread(
            window_doc_ids[windows.first_rows]
        )
        is_duplicate = self.found_in_block(windows, in_later_doc) | windows.spread(
            Inbox(responses).read("found", bool)
        )
        return candidates.extended(block_id, is_duplicate, self.length, self.longer)


class _LastLevel(_FilterLevel):
    """The last level, which finds candidates that also occur in a document with a smaller id."""

    question = ("fingerprint", "earliest")

    def ask(self, block_id: int, block: pa.Table) -> pa.Table:
        candidates, windows = self.grouped(block)
        first_starts = candidates.starts[windows.first_rows]
        return parcels.build_messages(
            block_id,
            parcels.hash_to_bucket(windows.keys, self.buckets),
            fingerprint=window_hashes(candidates.hashes, self.length, seed=1)[
                first_starts
            ],
            earliest=candidates.word_holders()[first_starts],
        )

    def answer(self, bucket_id: int, requests: pa.Table) -> pa.Table:
        inbox = Inbox(requests)
        windows = Groups.of(inbox.read("fingerprint", self.width))
        earliest_doc_ids = inbox.read("earliest", np.int64)
        has_earlier_match = earliest_doc_ids > windows.spread(
            windows.reduce(earliest_doc_ids, np.minimum)
        )
        return parcels.build_messages(
            bucket_id, inbox.senders("earliest", np.int64), found=has_earlier_match
        )

    def found_in_block(self, windows: Groups, in_later_doc: np.ndarray) -> np.ndarray:
        return in_later_doc


def _run_levels(
    docs: DataFrame,
    n_blocks: int,
    length: int,
    max_length: int | None,
    scratch: Scratch,
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each level's window length and resulting state, until no candidates remain or ``max_length`` is processed."""
    state_df = parcels.assign_blocks(docs, n_blocks)
    while True:
        next_length = min(2 * length, max_length or 2 * length)
        fingerprint_dtype = np.uint64 if max_length in (None, length) else np.uint32
        level = (_LastLevel if length == max_length else _FilterLevel)(
            length, next_length, n_blocks, fingerprint_dtype
        )
        requests_df = parcels.apply_per_receiver(
            level.ask, parcels.schema(*level.question), state_df
        )
        responses_df = parcels.apply_per_receiver(
            level.answer, parcels.schema("found"), requests_df
        )
        state_df = scratch.keep(
            parcels.apply_per_receiver(
                level.advance, _STATE_SCHEMA, state_df, responses_df
            )
        )
        yield length, state_df
        if length == max_length or state_df.filter("alive").isEmpty():
            return
        length = next_length


def _read_set_bit_indices(state: Inbox, column: str) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(state.read(column, np.uint8)))


def _covered_spans(_: int, row: pa.Table) -> pa.Table:
    state = Inbox(row)
    spans = positions_to_spans(
        _read_set_bit_indices(state, "places"), state.read("offsets", np.int64)
    )
    doc_spans = pa.table({"doc_id": state.read("doc_ids", np.int64), "spans": spans})
    return doc_spans.filter(spans.value_lengths().to_numpy() > 0)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove ``spans`` from each text. Unchanged texts are returned as null to avoid sending them back to the JVM."""
    words = Words.of(texts)
    removal_mask = words.marked(spans)
    n_removed = arrays.row_sums(removal_mask, words.offsets)
    cleaned_texts = pc.if_else(n_removed > 0, words.without(removal_mask), None)
    return pa.StructArray.from_arrays(
        [words.counts, n_removed, cleaned_texts], ["n_words", "n_removed", "text"]
    )

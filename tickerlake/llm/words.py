"""Vectorised word tokenisation and hashing of words and n-grams, with no Python loop over either."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from tickerlake.llm import arrays
from tickerlake.llm.arrays import GOLDEN_RATIO_64, ArrowColumn, mix64

# Both separator sets are ASCII, so splitting UTF-8 bytes on them never breaks a multi-byte character.
WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

SHINGLE_WORDS = 5

# Half-open ranges of zero-based word positions within a text.
SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"

# Texts are processed in batches of about this size to bound task memory.
TEXT_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class Words:
    """A batch of tokenised texts. Words are byte ranges of ``data``, where each text is prefixed with one space.

    ``offsets`` holds the text boundaries as word indices, and ``text_offsets`` as byte offsets.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: ArrowColumn, separators: bytes = WHITESPACE, lower: bool = False
    ) -> "Words":
        """Tokenise ``texts`` on ``separators``, optionally lower-casing ASCII letters. Null texts have no words."""
        prefixed = pc.binary_replace_slice(
            texts.cast(pa.large_binary()).fill_null(b""), 0, 0, b" "
        )
        content, text_offsets = arrays.from_binary(prefixed, np.uint8)
        data = content.tobytes() + b" " * 8
        is_word_byte = np.frombuffer(
            data.translate(bytes(code not in separators for code in range(256))), bool
        )
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = boundaries[0::2] + 1
        stops = boundaries[1::2] + 1
        content = np.frombuffer(data.lower() if lower else data, np.uint8)
        return cls(
            content, text_offsets, starts, stops, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_length`` bytes."""
        lengths = (
            self.stops - self.starts
            if prefix_length is None
            else np.minimum(self.stops - self.starts, prefix_length)
        )
        hashes = mix64(
            self._eight_bytes(self.starts, lengths)
            + lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        long_words = np.flatnonzero(lengths > 8)
        tail_block_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_block_counts)
        block_offsets = 8 * arrays.ranges(1, tail_block_counts)
        tail_blocks = self._eight_bytes(
            self.starts[word_indices] + block_offsets,
            lengths[word_indices] - block_offsets,
        )
        hashes[long_words] += arrays.row_sums(
            mix64(tail_blocks - block_offsets.view(np.uint64) * GOLDEN_RATIO_64),
            arrays.lengths_to_offsets(tail_block_counts),
        )
        return hashes

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        strided_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return strided_view[starts] << (64 - 8 * np.minimum(lengths, 8)).view(np.uint64)

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the bytes of the words at ``indices``."""
        boundaries = np.append(
            np.column_stack([self.starts, self.stops]), len(self.data)
        )
        return arrays.to_binary(self.data, boundaries).take(2 * indices)

    def marked(self, spans: pa.Array) -> np.ndarray:
        """Return a boolean mask of the words covered by each text's ``spans``, given as ``SPANS_TYPE``."""
        flat_spans = spans.flatten()
        base_offsets = np.repeat(self.offsets[:-1], spans.value_lengths().to_numpy())
        start = flat_spans.field("start").to_numpy()
        stop = flat_spans.field("stop").to_numpy()
        mask = np.zeros(len(self.starts), bool)
        mask[arrays.ranges(base_offsets + start, stop - start)] = True
        return mask

    def without(self, remove_mask: np.ndarray) -> pa.Array:
        """Return the texts without the masked words and their trailing separators. All other bytes are preserved."""
        removed = np.flatnonzero(remove_mask)
        text_indices = np.searchsorted(self.offsets, removed, "right") - 1
        next_starts = np.minimum(
            np.append(self.starts, len(self.data))[removed + 1],
            self.text_offsets[text_indices + 1],
        )
        keep_mask = np.ones(self.text_offsets[-1], bool)
        keep_mask[self.text_offsets[:-1]] = False
        keep_mask[
            arrays.ranges(self.starts[removed], next_starts - self.starts[removed])
        ] = False
        bytes_removed = np.bincount(
            text_indices, next_starts - self.starts[removed], len(self.counts)
        ).astype(np.int64)
        offsets = arrays.lengths_to_offsets(
            np.diff(self.text_offsets) - 1 - bytes_removed
        )
        return arrays.to_binary(self.data[: len(keep_mask)][keep_mask], offsets).view(
            pa.string()
        )


def positions_to_spans(positions: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Merge sorted word positions into contiguous spans per text, returned as ``SPANS_TYPE``."""
    text_indices = np.searchsorted(offsets, positions, "right") - 1
    run_starts = np.flatnonzero(
        arrays.run_start_mask(positions - np.arange(len(positions)), text_indices)
    )
    start = positions[run_starts] - offsets[text_indices[run_starts]]
    spans = pa.StructArray.from_arrays(
        [start, start + np.diff(run_starts, append=len(positions))], ["start", "stop"]
    )
    return arrays.to_lists(
        spans, np.searchsorted(text_indices[run_starts], np.arange(len(offsets)))
    )


def slice_by_bytes(
    texts: ArrowColumn, batch_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[slice]:
    """Yield slices of about ``batch_bytes`` bytes each, without splitting any text."""
    return arrays.slice_by_weight(_text_byte_sizes(texts), batch_bytes)


def _text_byte_sizes(texts: ArrowColumn) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy() + 1


def text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., F.Column]:
    """Create an Arrow UDF that applies ``func`` to all input columns, in batches sized by the text columns' bytes."""

    def apply_in_batches(*columns: pa.Array) -> pa.Array:
        sizes = sum(
            _text_byte_sizes(column)
            for column in columns
            if column.type in (pa.string(), pa.large_string())
        )
        batches = arrays.slice_by_weight(sizes, TEXT_BATCH_BYTES)
        return pa.concat_arrays(
            [func(*(column[batch] for column in columns)) for batch in batches]
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it once for a filter and again for the projection.
    return F.arrow_udf(apply_in_batches, return_type).asNondeterministic()


def word_hashes(texts: ArrowColumn, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's whitespace-separated words as a ragged array."""
    hashes = [np.empty(0, np.uint64)]
    counts = [np.empty(0, np.int64)]
    for batch in slice_by_bytes(texts):
        words = Words.of(texts[batch], lower=lower)
        hashes.append(words.hashes())
        counts.append(words.counts)
    return np.concatenate(hashes), arrays.lengths_to_offsets(np.concatenate(counts))


def window_hashes(hashes: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Hash every sliding window of ``length`` words. Different seeds give independent hashes."""
    windows = mix64(hashes + np.uint64(seed)) if seed else hashes
    width = 1
    while width < length:
        step = min(width, length - width)
        windows = mix64(windows[:-step] * GOLDEN_RATIO_64 + windows[step:])
        width = width + step
    return windows


def window_starts(offsets: np.ndarray, length: int) -> np.ndarray:
    """Return the start positions of the ``length``-word windows that do not cross a text boundary."""
    return arrays.ranges(offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0))


def shingles(texts: ArrowColumn, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's lower-cased ``length``-word shingles as a ragged array, keeping duplicates.

    A shorter text yields a single shingle of all its words; a text with no words yields none.
    """
    hashes, offsets = word_hashes(texts, lower=True)
    counts = np.diff(offsets)
    padding = np.where(counts > 0, np.maximum(length - counts, 0), 0)
    padded = np.insert(hashes, np.repeat(offsets[1:], padding), 0)
    starts = window_starts(arrays.lengths_to_offsets(counts + padding), length)
    return window_hashes(padded, length)[starts], arrays.lengths_to_offsets(
        np.maximum(counts + padding - length + 1, 0)
    )


def shingle_sets(texts: ArrowColumn, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`shingles`, but with each text's hashes sorted and deduplicated."""
    hashes, offsets = shingles(texts, length)
    for row in np.split(hashes, offsets[1:-1]):
        row.sort()
    distinct_mask = arrays.run_start_mask(
        hashes, arrays.offsets_to_row_indices(offsets)
    )
    return hashes[distinct_mask], arrays.lengths_to_offsets(
        arrays.row_sums(distinct_mask, offsets)
    )

"""Feature extraction for the quality model: a hashed bag of words and structural text statistics."""

import string

import numpy as np
import pyarrow as pa

from tickerlake.llm import arrays
from tickerlake.llm.arrays import GOLDEN_RATIO_64, Groups
from tickerlake.llm.words import Words

WORD_BITS = 17
WORD_SLOTS = 1 << WORD_BITS
WORD_ENTRY = np.dtype([("slot", "<i4"), ("value", "<f4")])

_PROSE_PUNCTUATION = ".,;:'\"()-"
_BYTE_CLASSES = {
    "upper_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "punctuation_share": _PROSE_PUNCTUATION.encode(),
    "symbol_share": "".join(
        char for char in string.punctuation if char not in _PROSE_PUNCTUATION
    ).encode(),
    "non_ascii_share": bytes(range(128, 256)),
}

STRUCTURAL_FEATURES = (
    "log_words",
    "shortness",
    "log_word_length",
    "log_line_words",
    "distinct_word_share",
    "stutter_share",
    "repeated_line_share",
    *_BYTE_CLASSES,
)


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a ragged array of ``WORD_ENTRY``, its row offsets, and a matrix of ``STRUCTURAL_FEATURES``.

    A word's value is the square root of its relative term frequency, so each row has unit L2 norm regardless of
    text length.
    """
    words = Words.of(texts)
    lines = Words.of(_one_word_per_line(texts))
    hashes = words.hashes()
    text_indices = arrays.offsets_to_row_indices(words.offsets)
    n_words = np.maximum(words.counts, 1)
    n_bytes = np.diff(words.text_offsets)

    flat_indices, counts = np.unique(
        text_indices << WORD_BITS | (hashes >> (64 - WORD_BITS)).view(np.int64),
        return_counts=True,
    )
    entries = np.empty(len(flat_indices), WORD_ENTRY)
    entries["slot"], entries["value"] = flat_indices & (WORD_SLOTS - 1), np.sqrt(
        counts / n_words[flat_indices >> WORD_BITS]
    )
    offsets = np.searchsorted(flat_indices, np.arange(len(texts) + 1) << WORD_BITS)

    repeated_bytes = lines.stops - lines.starts
    repeated_bytes[
        Groups.of(
            lines.hashes()
            + arrays.offsets_to_row_indices(lines.offsets).view(np.uint64)
            * GOLDEN_RATIO_64
        ).first_rows
    ] = 0
    features = {
        "log_words": np.log1p(words.counts),
        "shortness": 1 / np.sqrt(1 + words.counts),
        "log_word_length": np.log(n_bytes / n_words),
        "log_line_words": np.log(n_words / np.maximum(lines.counts, 1)),
        "distinct_word_share": np.diff(offsets) / n_words,
        "stutter_share": arrays.row_sums(
            ~arrays.run_start_mask(hashes, text_indices), words.offsets
        )
        / n_words,
        "repeated_line_share": arrays.row_sums(repeated_bytes, lines.offsets) / n_bytes,
    }
    content = words.data.tobytes()
    for name, byte_class in _BYTE_CLASSES.items():
        positions = np.flatnonzero(
            np.frombuffer(
                content.translate(bytes(code in byte_class for code in range(256))),
                bool,
            )
        )
        features[name] = (
            np.diff(np.searchsorted(positions, words.text_offsets)) / n_bytes
        )
    return (
        entries,
        offsets,
        np.column_stack([features[name] for name in STRUCTURAL_FEATURES]),
    )


def _one_word_per_line(texts: pa.Array) -> pa.Array:
    content, offsets = arrays.from_binary(texts, np.uint8)
    underscored = content.tobytes().translate(bytes.maketrans(b" \t", b"__"))
    return arrays.to_binary(np.frombuffer(underscored, np.uint8), offsets)

"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

import os
from collections.abc import Sequence
from dataclasses import replace
from itertools import batched, chain, compress

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tickerlake.llm import arrays
from tickerlake.llm.arrays import ArrowColumn, Groups
from tickerlake.llm.words import Words

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# Approximate tokenisation batch size: large enough for most words in a batch to repeat.
TOKENISE_BATCH_BYTES = 4 << 20

# A worker clears its word cache once it exceeds this many token ids (about 100 MB).
MAX_CACHED_IDS = 10_000_000

_PROBE_TEXT = " One  Two,\nthree.\t4 5,\r\n\v\f's It's"


def vocabulary_path(
    name: str = DEFAULT_VOCABULARY, directory: str | None = None
) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Caching encoder that produces the same ids as ``tokenizers`` without special tokens, several times faster.

    A vocabulary that has an end-of-word suffix and ignores whitespace and case encodes each word independently. In
    that case each distinct word is tokenised once and the output is assembled from cached ids. A broadcast encoder
    keeps its cache for the lifetime of the worker. Other vocabularies fall back to tokenising whole texts.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._forget()
        self._by_word = np.array_equal(
            self._encode_words(pa.array([_PROBE_TEXT]))[0],
            self._ask_library([_PROBE_TEXT])[0],
        )

    def encode(self, texts: ArrowColumn, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token ids followed by ``end_id``, as a ragged array. Nulls are treated as empty."""
        ids, offsets = (
            self._encode_words(texts)
            if self._by_word
            else self._ask_library(_decode_texts(texts))
        )
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_words(self, texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
        if len(self._ids) > MAX_CACHED_IDS:
            self._forget()
        words = _normalise_words(Words.of(texts))
        word_groups = Groups.of(words.hashes())
        insertion_points = np.searchsorted(self._words, word_groups.keys)
        is_uncached = (
            np.searchsorted(self._words, word_groups.keys, "right") == insertion_points
        )
        ids, starts, lengths = self._ask_for_words(
            _decode_texts(words.spelled(word_groups.first_rows[is_uncached]))
        )
        self._words = np.insert(
            self._words, insertion_points[is_uncached], word_groups.keys[is_uncached]
        )
        self._starts = np.insert(
            self._starts, insertion_points[is_uncached], starts + len(self._ids)
        )
        self._lengths = np.insert(self._lengths, insertion_points[is_uncached], lengths)
        self._ids = np.concatenate([self._ids, ids])

        cache_indices = np.searchsorted(self._words, word_groups.keys)
        group_indices = word_groups.labels()
        starts = self._starts[cache_indices][group_indices]
        lengths = self._lengths[cache_indices][group_indices]
        return (
            self._ids[arrays.ranges(starts, lengths)],
            arrays.lengths_to_offsets(lengths)[words.offsets],
        )

    def _ask_for_words(
        self, words: list[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokenise the words, returning the token ids and each word's start offset and token count.

        Alphabetic words are joined into one text per batch, which halves tokenisation time. Each word has at least
        one end-of-word token, so if there are exactly as many of these as words, they mark the word boundaries.
        """
        is_alpha = np.fromiter(map(str.isalpha, words), bool, len(words))
        results = [self._ask_library(list(compress(words, ~is_alpha)))]
        for batch in batched(compress(words, is_alpha), 256):
            ids, _ = self._ask_library([" ".join(batch)])
            word_ends = np.flatnonzero(self._ends_word[ids]) + 1
            results.append(
                (ids, np.append(0, word_ends))
                if len(word_ends) == len(batch)
                else self._ask_library(batch)
            )
        lengths = np.concatenate([offsets[1:] - offsets[:-1] for _, offsets in results])
        inverse_order = np.argsort(np.argsort(is_alpha, kind="stable"))
        return (
            np.concatenate([ids for ids, _ in results]),
            arrays.lengths_to_offsets(lengths)[inverse_order],
            lengths[inverse_order],
        )

    def _ask_library(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        batches = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batched(texts, 256)
        )
        encoded = [encoding.ids for encoding in chain.from_iterable(batches)]
        return np.fromiter(
            chain.from_iterable(encoded), np.uint32
        ), arrays.lengths_to_offsets([len(ids) for ids in encoded])

    def _forget(self) -> None:
        self._words, self._ids = np.empty(0, np.uint64), np.empty(0, np.uint32)
        self._starts, self._lengths = np.empty(0, np.int32), np.empty(0, np.int32)


def _normalise_words(words: Words) -> Words:
    """Lowercase leading capitals and split a trailing comma or period into a separate word.

    This reduces the number of distinct words without changing the token ids. Both rules apply only next to a
    letter in a-z, so combining marks and punctuation sequences are unaffected.
    """

    def in_char_range(positions: np.ndarray, first: str, last: str) -> np.ndarray:
        return words.data[positions] - np.uint8(ord(first)) <= ord(last) - ord(first)

    data = words.data.copy()
    capital_positions = words.starts[in_char_range(words.starts, "A", "Z")]
    data[capital_positions[in_char_range(capital_positions + 1, "a", "z")]] += ord(
        "a"
    ) - ord("A")
    split_indices = np.flatnonzero(
        np.isin(data[words.stops - 1], list(b",."), kind="sort")
    )
    split_indices = split_indices[
        in_char_range(words.stops[split_indices] - 2, "a", "z")
    ]
    punct_positions = words.stops[split_indices] - 1
    starts = np.insert(words.starts, split_indices + 1, punct_positions)
    stops = np.insert(words.stops, split_indices, punct_positions)
    return replace(
        words,
        data=data,
        starts=starts,
        stops=stops,
        offsets=np.searchsorted(starts, words.text_offsets),
    )


def _decode_texts(texts: ArrowColumn) -> list[str]:
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).fill_null(b"").to_numpy(False)
    ]

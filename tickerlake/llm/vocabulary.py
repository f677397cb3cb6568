"""Assign ids to the words of a corpus and count them, with the vocabulary hash-partitioned into buckets.

A token is a lowercased word or the end-of-text marker. A word is identified by its hash bucket (``home``) and its
index within that bucket (``place``).
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickerlake.llm import arrays, parcels
from tickerlake.llm.arrays import GOLDEN_RATIO_64, Groups
from tickerlake.llm.parcels import Inbox
from tickerlake.llm.scratch import Scratch
from tickerlake.llm.words import word_hashes

# Additive smoothing constant for the unigram baseline.
PSEUDO_COUNT = 0.1

_END_TOKEN_HASH = GOLDEN_RATIO_64
_BLOCK_COLUMNS = (
    "doc_ids",
    "learnt",
    "offsets",
    "n_known",
    "log_counts",
    "homes",
    "places",
    "tokens",
)


class WordIdLayout(NamedTuple):
    """Word id layout: ``bucket_id * stride + local_index``, where ``stride`` is the size of the largest bucket."""

    buckets: int
    stride: int

    @property
    def width(self) -> type[np.unsignedinteger]:
        """The dtype used to shuffle word ids: ``uint32`` if they fit, otherwise ``uint64``."""
        return np.uint32 if self.buckets * self.stride < 1 << 32 else np.uint64

    def numbers(self, bucket_ids: np.ndarray, local_indices: np.ndarray) -> np.ndarray:
        return bucket_ids.astype(self.width) * self.width(self.stride) + local_indices

    def homes_and_places(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bucket_ids, local_indices = np.divmod(word_ids, self.width(self.stride))
        return bucket_ids, local_indices.astype(np.uint32)


class EncodedCorpus(NamedTuple):
    """A corpus encoded as word ids, with its total and distinct training token counts.

    ``blocks`` has one row per :class:`Block`; ``vocabulary`` has one per bucket, with its words' training ``counts``.
    """

    blocks: DataFrame
    vocabulary: DataFrame
    numbering: WordIdLayout
    tokens: int
    distinct_tokens: int


class Block(NamedTuple):
    """A block of dictionary-encoded documents.

    ``tokens`` indexes into ``homes`` (ascending bucket ids) and ``places`` (each word's index within its bucket).
    """

    learnt: np.ndarray
    offsets: np.ndarray
    homes: np.ndarray
    places: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, inbox: Inbox) -> "Block":
        offsets = inbox.read("offsets", np.int64)
        tokens = np.frombuffer(
            pa.decompress(inbox.read("tokens", np.uint8), 4 * offsets[-1], "zstd"),
            np.uint32,
        )
        bucket_ids = inbox.read("homes", np.int32)
        local_indices = inbox.read("places", np.uint32)
        return cls(
            inbox.read("learnt", bool),
            offsets,
            bucket_ids,
            local_indices,
            tokens.astype(np.int64),
        )

    @property
    def contexts(self) -> np.ndarray:
        """The previous token at each position. Each text's end token also serves as the next text's start token."""
        return np.roll(self.tokens, 1)


def number_words(blocks_df: DataFrame, buckets: int, scratch: Scratch) -> EncodedCorpus:
    """Assign ids to the words of all documents, and count them in the training documents (``learnt`` is true)."""
    requests_df = parcels.apply_per_receiver(
        partial(_request_word_ids, buckets), parcels.schema("word", "count"), blocks_df
    )
    responses_df = parcels.apply_per_receiver(
        _assign_word_ids, parcels.schema("place", "count", "counts"), requests_df
    )
    result_schema = f"{parcels.schema(*_BLOCK_COLUMNS, 'counts')}, documents long, total long, known long, words long"
    result_df = scratch.keep(
        parcels.apply_per_receiver(
            _encode_block, result_schema, blocks_df, responses_df
        )
    )
    stride, *totals = result_df.selectExpr(
        "max(words)", "coalesce(sum(total), 0)", "coalesce(sum(known), 0)"
    ).first()
    encoded_df = result_df.filter("documents > 0").select(
        "receiver", "sender", *_BLOCK_COLUMNS
    )
    vocabulary_df = result_df.select("receiver", "sender", "counts")
    return EncodedCorpus(
        encoded_df, vocabulary_df, WordIdLayout(buckets, stride or 1), *totals
    )


def _group_tokens(docs: pa.Table) -> tuple[Groups, np.ndarray]:
    hashes, offsets = word_hashes(docs["text"], lower=True)
    return Groups.of(
        np.insert(hashes, offsets[1:], _END_TOKEN_HASH)
    ), offsets + np.arange(len(offsets))


def _request_word_ids(buckets: int, block: int, docs: pa.Table) -> pa.Table:
    word_groups, offsets = _group_tokens(docs)
    counts = word_groups.reduce(
        np.repeat(docs["learnt"].to_numpy(), np.diff(offsets))
    ).astype(np.uint32)
    return parcels.build_messages(
        block,
        parcels.hash_to_bucket(word_groups.keys, buckets),
        word=word_groups.keys,
        count=counts,
    )


def _assign_word_ids(bucket: int, asked: pa.Table) -> pa.Table:
    """Respond to each block with the local index and total training count of the words it requested.

    The bucket's counts are also sent to the block with the same id for storage.
    """
    inbox = Inbox(asked)
    word_groups = Groups.of(inbox.read("word", np.uint64) * GOLDEN_RATIO_64)
    counts = word_groups.reduce(inbox.read("count", np.uint32).astype(np.int64))
    local_indices = word_groups.labels().astype(np.uint32)
    responses = parcels.build_messages(
        bucket,
        inbox.senders("count", np.uint32),
        place=local_indices,
        count=word_groups.spread(counts),
    )
    return parcels.concat_messages(
        responses, parcels.build_state_message(bucket, counts=counts)
    )


def _encode_block(block: int, docs: pa.Table, answers: pa.Table) -> pa.Table:
    (word_groups, offsets), inbox = _group_tokens(docs), Inbox(answers)
    tokens = word_groups.labels()
    counts = inbox.read("count", np.int64)
    bucket_counts = inbox.read("counts", np.int64)
    state = parcels.build_state_message(
        block,
        doc_ids=docs["doc_id"].to_numpy(),
        learnt=docs["learnt"].to_numpy(),
        offsets=offsets,
        n_known=arrays.row_sums((counts > 0)[tokens], offsets),
        log_counts=arrays.row_sums(np.log10(counts + PSEUDO_COUNT)[tokens], offsets),
        homes=inbox.senders("place", np.uint32),
        places=inbox.read("place", np.uint32),
        tokens=np.frombuffer(pa.compress(tokens.astype(np.uint32), "zstd"), np.uint8),
        counts=bucket_counts,
    )
    n_known_words = np.count_nonzero(bucket_counts)
    totals = {
        "documents": len(docs),
        "total": bucket_counts.sum(),
        "known": n_known_words,
        "words": len(bucket_counts),
    }
    return pa.table(
        {name: state[name] for name in state.column_names}
        | {name: [total] for name, total in totals.items()}
    )

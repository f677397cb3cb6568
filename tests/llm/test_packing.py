from collections import defaultdict

import numpy as np

from tests.llm.texts import EDGE_CASE_TEXTS, TextGenerator, assign_random_ids
from tickerlake.llm.packing import (
    Harmonic,
    TokenChunk,
    assemble_sequences,
    pack_documents,
)
from tickerlake.llm.tokens import vocabulary_path


def test_each_size_class_packs_fixed_number_of_chunks():
    chunks = [
        TokenChunk(doc_id, 0, length, b"", length)
        for doc_id, length in enumerate([60, 40, 26, 34, 30, 9, 33, 50])
    ]
    sequences = Harmonic(capacity=100, classes=5).sequences(chunks)
    assert [[chunk.length for chunk in sequence] for sequence in sequences] == [
        [60],
        [40, 34],
        [26, 30, 33],
        [50, 9],
    ]


def test_splits_remainder_only_when_padding_exceeds_tolerance():
    assert list(Harmonic(capacity=100, classes=5).cuts(297)) == [
        (0, 100),
        (100, 100),
        (200, 97),
    ]
    assert list(Harmonic(capacity=100, classes=5).cuts(160)) == [
        (0, 100),
        (100, 50),
        (150, 10),
    ]
    assert list(Harmonic(capacity=100, tolerance=1).cuts(160)) == [(0, 100), (100, 60)]


def test_every_token_is_packed_once_with_little_padding(documents, library_ids):
    texts = assign_random_ids(
        [
            *map(TextGenerator().text, range(0, 1200, 5)),
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
        ]
    )
    chunks_df = pack_documents(
        documents(texts).repartition(3), vocabulary_path(), end_id=1
    )
    sequence_rows = assemble_sequences(
        chunks_df.coalesce(1), capacity=2048, pad_id=7
    ).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequence_rows
    }

    tokens_by_doc = defaultdict(list)
    for chunk in chunks_df.orderBy("start").collect():
        assert chunk.start == len(tokens_by_doc[chunk.doc_id])
        tokens_by_doc[chunk.doc_id] += sequences[chunk.sequence_id][
            chunk.offset : chunk.offset + chunk.length
        ]
    assert tokens_by_doc == {
        doc_id: [*library_ids(text), 1] for doc_id, text in texts.items()
    }
    assert all(
        sequences[row.sequence_id][row.n_tokens :] == [7] * (2048 - row.n_tokens)
        for row in sequence_rows
    )
    assert (
        sum(row.n_tokens for row in sequence_rows)
        == sum(map(len, tokens_by_doc.values()))
        > 0.98 * 2048 * len(sequence_rows)
    )


def test_handles_dirty_and_empty_input(untidy):
    chunks_df = pack_documents(untidy, vocabulary_path(), end_id=1)
    assert sorted(row.doc_id for row in chunks_df.filter("start = 0").collect()) == [
        1,
        2,
        3,
    ]
    assert pack_documents(untidy.limit(0), vocabulary_path(), end_id=1).count() == 0

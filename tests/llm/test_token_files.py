from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    index_by_id,
    assign_random_ids,
)
from tickerlake.llm import rans
from tickerlake.llm.token_files import read_token_files, write_token_files
from tickerlake.llm.tokens import Encoder, vocabulary_path

EDGE_CASE_FRAGMENTS = [
    *"AaJjsÉé.,'!7 \n\x1c\xa0 ̌Σ漢",
    "The",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@cache
def both_encoders(name):
    return Encoder(vocabulary_path(name)), Tokenizer.from_file(vocabulary_path(name))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join)
    )
)
def test_encoder_matches_reference_tokenizer(name, texts):
    encoder, tokenizer = both_encoders(name)
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=2)
    for i, text in enumerate(texts):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert ids[offsets[i] : offsets[i + 1]].tolist() == expected


def test_encoder_ignores_truncation_and_padding_in_vocabulary_file(
    library_ids, tmp_path
):
    tokenizer = Tokenizer.from_file(vocabulary_path())
    text = TextGenerator().text(50)
    tokenizer.enable_truncation(8)
    tokenizer.enable_padding(length=8)
    tokenizer.save(f"{tmp_path}/fixed.json")
    ids, _ = Encoder(f"{tmp_path}/fixed.json").encode(pa.array([text, "a"]), end_id=2)
    assert ids.tolist() == [*library_ids(text), 2, *library_ids("a"), 2]


def make_encoded_block(size, vocab_size=50_000):
    ids = (np.random.default_rng(size).zipf(1.3, size) % vocab_size).astype(np.uint32)
    freq_table = rans.FrequencyTable.from_counts(np.bincount(ids))
    return ids, freq_table, *rans.encode(ids, freq_table)


@pytest.mark.parametrize(
    ("size", "distinct"), [(1, 9), (511, 9), (512, 1), (3001, 2), (1_100_003, 70_000)]
)
def test_blocks_round_trip_and_compress_near_entropy_limit(size, distinct):
    ids, freq_table, stream, checkpoints = make_encoded_block(size, distinct)
    assert np.array_equal(rans.decode(stream, checkpoints, size, freq_table), ids)
    assert 8 * len(stream) <= 1.01 * -np.log2(np.bincount(ids)[ids] / size).sum()


def test_corruption_is_detected_and_other_segments_still_decode():
    ids, freq_table, stream, checkpoints = make_encoded_block(1_100_000)
    # Simulate corruption with a flipped bit in the first segment and with a truncated stream.
    flipped = stream[:100] + bytes([stream[100] ^ 1]) + stream[101:]
    for corrupted in (flipped, stream[:-8]):
        with pytest.raises(rans.CorruptBlockError):
            rans.decode(corrupted, checkpoints, len(ids), freq_table)
    assert np.array_equal(
        rans.decode(
            flipped, checkpoints, len(ids), freq_table, range(600_000, len(ids))
        ),
        ids[600_000:],
    )


def test_token_files_round_trip(spark, documents, library_ids, tmp_path):
    texts = assign_random_ids(
        [*map(TextGenerator().text, range(200)), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    )
    write_token_files(
        documents(texts),
        f"{tmp_path}/tokens",
        vocabulary_path(),
        end_id=2,
        part_bytes=15_000,
    )

    rows = index_by_id(read_token_files(spark, f"{tmp_path}/tokens"))
    expected = {doc_id: [*library_ids(texts[doc_id]), 2] for doc_id in sorted(texts)}
    assert {
        doc_id: np.frombuffer(row.ids, "<u4").tolist() for doc_id, row in rows.items()
    } == expected
    end_offsets = [rows[doc_id].start + rows[doc_id].n_tokens for doc_id in expected]
    assert end_offsets == list(accumulate(map(len, expected.values())))
    rows_in_range = index_by_id(
        read_token_files(spark, f"{tmp_path}/tokens", between=(100, 200))
    )
    assert rows_in_range == {
        doc_id: row for doc_id, row in rows.items() if 100 <= doc_id <= 200
    }


def test_handles_dirty_and_empty_tables(spark, untidy, tmp_path):
    for name, docs_df, expected_ids in [
        ("untidy", untidy, {1, 2, 3}),
        ("empty", untidy.limit(0), set()),
    ]:
        write_token_files(docs_df, f"{tmp_path}/{name}", vocabulary_path(), end_id=2)
        assert (
            index_by_id(read_token_files(spark, f"{tmp_path}/{name}")).keys()
            == expected_ids
        )

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.texts import EDGE_CASE_TEXTS, TextGenerator
from tickerlake.llm import jaccard_join, repeats, vocabulary
from tickerlake.llm.arrays import Groups

REQUEST_BUILDERS = {
    "windows": repeats._FilterLevel(4, 8, 5, np.uint32).ask,
    "last windows": repeats._LastLevel(13, 13, 5, np.uint64).ask,
    "shingles": jaccard_join._ShingleRanker(5, 75, 5).ask,
    "words": lambda block_id, docs: vocabulary._request_word_ids(5, block_id, docs),
}


def make_block(texts):
    return pa.table(
        {"doc_id": range(len(texts)), "text": texts, "learnt": [True] * len(texts)}
    )


@pytest.mark.parametrize("ask", REQUEST_BUILDERS.values(), ids=REQUEST_BUILDERS)
def test_requests_are_independent_of_row_order(ask):
    block = make_block([*map(TextGenerator().text, range(60)), *EDGE_CASE_TEXTS] * 2)
    assert ask(0, block) == ask(
        0, block.take(np.random.default_rng(0).permutation(len(block)))
    )


@pytest.mark.parametrize("ask", REQUEST_BUILDERS.values(), ids=REQUEST_BUILDERS)
def test_duplicates_within_block_do_not_increase_request_size(ask):
    text = TextGenerator().text(200)
    assert ask(0, make_block([text] * 500)).nbytes == ask(0, make_block([text])).nbytes


@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1)))
def test_grouping_distinguishes_keys_differing_only_in_low_bits(keys):
    keys = np.array(keys, np.uint64)
    groups = Groups.of(keys)
    assert np.array_equal(groups.order, np.argsort(keys, kind="stable"))
    assert np.array_equal(groups.keys[groups.labels()], keys) and np.array_equal(
        groups.keys, np.unique(keys)
    )

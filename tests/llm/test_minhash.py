import numpy as np
import pytest

from tests.llm.test_jaccard_join import make_similar_texts
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    find_components,
    brute_force_neighbours,
    assign_random_ids,
    shingle_set,
)
from tickerlake.llm.minhash import MinHash, find_near_duplicates


def test_minhash_estimates_jaccard_similarity(table):
    generator, minhash = TextGenerator(), MinHash()
    pairs = [
        (text, generator.edited(text, i % 60))
        for i, text in enumerate(map(generator.text, [200] * 300))
    ]
    pairs_df = table("a string, b string", *pairs)
    signatures_df = pairs_df.select(
        minhash.signature("a").alias("a"), minhash.signature("b").alias("b")
    )
    estimates = [
        row[0] for row in signatures_df.select(minhash.likeness("a", "b")).collect()
    ]
    set_pairs = [(shingle_set(a), shingle_set(b)) for a, b in pairs]
    errors = np.array(estimates) - [len(a & b) / len(a | b) for a, b in set_pairs]
    assert errors.mean() == pytest.approx(0, abs=0.01)
    assert errors.std() < 0.5 / minhash.size**0.5


def test_signatures_match_iff_shingle_sets_match(documents):
    texts = dict(enumerate(EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[::-1]))
    signatures = dict(
        documents(texts).select("doc_id", MinHash().signature("text")).collect()
    )
    for a in texts:
        for b in texts:
            assert (signatures[a] == signatures[b]) == (
                shingle_set(texts[a]) == shingle_set(texts[b])
            )


def test_clusters_match_brute_force(documents):
    texts = assign_random_ids(make_similar_texts())
    assert dict(find_near_duplicates(documents(texts)).collect()) == find_components(
        brute_force_neighbours(texts)
    )


def test_handles_dirty_and_empty_input(untidy):
    assert sorted(find_near_duplicates(untidy).collect()) == [(1, 1), (2, 1), (3, 3)]
    assert find_near_duplicates(untidy.limit(0)).count() == 0

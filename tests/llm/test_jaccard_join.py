import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    index_by_id,
    find_components,
    brute_force_neighbours,
    assign_random_ids,
    shingle_set,
)
from tickerlake.llm.jaccard_join import drop_near_duplicates, jaccard_components
from tickerlake.llm.regions import RegionJoin
from tickerlake.llm.voronoi import Sets, Space
from tickerlake.llm.words import shingle_sets

SMALL_TASK_JOIN = RegionJoin(Space(pivots=3, leaf_size=8), capacity=3000, max_sets=30)


def make_similar_texts():
    """Generate texts covering several near-duplicate patterns.

    Includes a dense cluster, a chain of overlapping windows, small clusters, exact duplicates and a passage shared
    by many documents.
    """
    generator = TextGenerator()
    base_text = generator.text(120)
    shared_passage = generator.text(70)
    chain_words = generator.words(1000)
    texts = [generator.edited(base_text, i % 7) for i in range(130)]
    texts += [
        " ".join(chain_words[start : start + 90])
        for start in range(0, 900, 6)
        if not 400 < start < 420
    ]
    for original in (generator.text(size) for size in range(6, 120, 6)):
        texts += [
            original,
            original.upper(),
            generator.edited(original, 1),
            generator.edited(original, 3),
        ]
    texts += [f"{shared_passage} {generator.text(i % 40)}" for i in range(60)]
    return [*texts, *[generator.text(20)] * 50, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]


@pytest.mark.parametrize(
    ("join", "count_links"),
    [(RegionJoin(), True), (SMALL_TASK_JOIN, True), (SMALL_TASK_JOIN, False)],
    ids=[
        "regions fit in tasks",
        "split and tiled",
        "split with connected pairs skipped",
    ],
)
def test_components_match_brute_force(documents, join, count_links):
    texts = assign_random_ids(make_similar_texts())
    result = index_by_id(
        jaccard_components(documents(texts), join=join, count_links=count_links)
    )
    neighbours = brute_force_neighbours(texts)
    assert {
        doc_id: row.component_id for doc_id, row in result.items()
    } == find_components(neighbours)
    assert all(
        row.n_shingles == len(shingle_set(texts[doc_id]))
        for doc_id, row in result.items()
    )
    if count_links:
        assert {doc_id: row.n_links for doc_id, row in result.items()} == {
            k: len(v) for k, v in neighbours.items()
        }


def test_avoids_all_pairs_comparison_for_long_chains_and_templates(
    documents, monkeypatch
):
    chain_words = [f"w{i}" for i in range(4000)]
    template = TextGenerator().text(84)
    chain_texts = [
        " ".join(chain_words[start : start + 90])
        for start in range(0, 3900, 6)
        if start % 1000 > 20
    ]
    templated_texts = [
        template + "".join(f" p{page}-{word}" for word in range(20))
        for page in range(300)
    ]
    texts = assign_random_ids(chain_texts + templated_texts)
    pair_counts = []
    original_join_groups = RegionJoin._join_groups

    def spy_join_groups(join, members, keys):
        pair_counts.extend(
            row["count"] ** 2 // 2 for row in members.groupBy(keys).count().collect()
        )
        return original_join_groups(join, members, keys)

    monkeypatch.setattr(RegionJoin, "_join_groups", spy_join_groups)
    result = index_by_id(
        jaccard_components(documents(texts), join=SMALL_TASK_JOIN, count_links=True)
    )

    neighbours = brute_force_neighbours(texts)
    expected = {
        doc_id: (root, len(neighbours[doc_id]))
        for doc_id, root in find_components(neighbours).items()
    }
    assert {
        doc_id: (row.component_id, row.n_links) for doc_id, row in result.items()
    } == expected
    assert sum(pair_counts) < 40 * len(texts)


@pytest.mark.parametrize("percent", [40, 75, 90, 100])
def test_regions_emit_each_similar_pair_once(percent):
    texts = [text for text in make_similar_texts() if shingle_set(text)]
    sets = Sets(*shingle_sets(pa.array(texts), 5))
    candidate_mask = np.ones((len(texts), len(texts)), bool)
    pairs = [
        sorted(pair)
        for endpoints in Space(percent, leaf_size=4).links(sets, candidate_mask)
        for pair in zip(*endpoints)
    ]
    neighbours = brute_force_neighbours(dict(enumerate(texts)), percent)
    assert sorted(pairs) == sorted(
        [a, b] for a in neighbours for b in neighbours[a] if a < b
    )


def test_similarity_threshold_is_inclusive(documents):
    texts = {
        1: "a b c d e f g",
        2: "a b c d e f g h",
        3: "p q r s t u",
        4: "p q r s t u v",
    }
    result = index_by_id(jaccard_components(documents(texts)))
    assert {doc_id: row.component_id for doc_id, row in result.items()} == {
        1: 1,
        2: 1,
        3: 3,
        4: 4,
    }


def test_handles_dirty_and_empty_input(untidy):
    deduped_df = drop_near_duplicates(untidy)
    assert deduped_df.columns == untidy.columns
    assert index_by_id(deduped_df).keys() == {1, 3}
    assert jaccard_components(untidy.limit(0)).count() == 0

from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    index_by_id,
    ascii_lower,
    assign_random_ids,
    split_words,
)
from tickerlake.llm import pitman_yor
from tickerlake.llm.pitman_yor import Settings, score_documents
from tickerlake.llm.seating import MAX_EXACT_CUSTOMERS, Restaurant
from tickerlake.llm.vocabulary import number_words

SHORT_CHAIN = Settings(burn_in=1, samples=2)
END = None


@pytest.fixture(params=[0, 1 << 40], ids=["narrow", "wide"])
def numbers_of_either_width(request, monkeypatch):
    """Run with normal word IDs, then with a larger stride between buckets to simulate IDs that exceed 32 bits."""

    def number_words_with_gaps(*args):
        corpus = number_words(*args)
        return corpus._replace(
            numbering=corpus.numbering._replace(
                stride=corpus.numbering.stride + request.param
            )
        )

    monkeypatch.setattr(pitman_yor, "number_words", number_words_with_gaps)


def exact_table_count_distribution(restaurant, n_customers, parent_probability):
    """Compute the Chinese restaurant process table count distribution by enumerating all seating arrangements."""
    seatings = [((1,), 1.0)]
    for _ in range(n_customers - 1):
        next_seatings = []
        for sizes, weight in seatings:
            next_seatings.append(
                (
                    (*sizes, 1),
                    weight
                    * restaurant.new_table_weight(len(sizes))
                    * parent_probability,
                )
            )
            for i, size in enumerate(sizes):
                next_seatings.append(
                    (
                        (*sizes[:i], size + 1, *sizes[i + 1 :]),
                        weight * (size - restaurant.discount),
                    )
                )
        seatings = next_seatings
    weights = np.bincount(
        [len(sizes) for sizes, _ in seatings], [weight for _, weight in seatings]
    )
    return weights / weights.sum()


def test_gibbs_sampler_converges_to_exact_distribution():
    restaurant = Restaurant(discount=0.7, strength=2.0)
    rng = np.random.default_rng(0)
    customer_counts = np.full(40_000, 7)
    table_counts = np.ones(40_000, np.int64)
    for _ in range(15):
        table_counts = restaurant.draw_tables(
            customer_counts, restaurant.draw_pull(table_counts, rng) * 0.3, rng
        )
    assert np.bincount(table_counts) / len(table_counts) == pytest.approx(
        exact_table_count_distribution(restaurant, 7, 0.3), abs=0.01
    )


@pytest.mark.parametrize("weight", [0.01, 3, 200, 1e5])
def test_approximate_sampler_matches_exact_sampler_at_cutoff(weight):
    restaurant = Restaurant(discount=0.8, strength=1.0)
    rng = np.random.default_rng(0)
    exact_mean, approx_mean = (
        restaurant.draw_tables(
            np.full(4000, n_customers), np.full(4000, weight), rng
        ).mean()
        for n_customers in (MAX_EXACT_CUSTOMERS, MAX_EXACT_CUSTOMERS + 1)
    )
    assert approx_mean == pytest.approx(exact_mean, rel=0.03)


def test_scores_match_manual_calculation_for_unique_seating(
    documents, numbers_of_either_width
):
    settings = Settings(
        Restaurant(0.5, 1.0), Restaurant(0.25, 2.0), burn_in=1, samples=1
    )
    scores = index_by_id(
        score_documents(
            documents({1: "a B", 2: "b", 3: "new"}), F.col("doc_id") == 1, settings
        )
    )
    p_unknown = (2 + 0.25 * 3) / 4 / 5
    p_known = 0.75 / 5 + p_unknown
    assert scores[1].score == pytest.approx(3 * log10((0.5 + 1.5 * p_known) / 2))
    assert scores[2].score == pytest.approx(
        log10(0.75 * p_known) + log10((0.5 + 1.5 * p_known) / 2)
    )
    assert scores[3].score == pytest.approx(log10(0.75 * p_unknown) + log10(p_known))
    assert scores[3].perplexity == pytest.approx((0.75 * p_unknown * p_known) ** -0.5)


def test_probabilities_of_all_texts_sum_to_one(documents, numbers_of_either_width):
    """Check normalization over all texts made of "a" and the out-of-vocabulary word "b".

    The scores of short texts determine the transition matrix, and therefore the probability of every longer text.
    """
    probes = ["", "a", "b", "a a", "a b", "b a", "b b"]
    texts = dict(enumerate(probes + ["a " * (i % 6) for i in range(60)]))
    scores = index_by_id(
        score_documents(documents(texts), F.col("doc_id") >= len(probes), SHORT_CHAIN)
    )
    p_empty, *single_word_probs, p_aa, p_ab, p_ba, p_bb = (
        10 ** scores[doc_id].score for doc_id in range(len(probes))
    )
    transitions = (
        np.array([[p_aa, p_ab], [p_ba, p_bb]]) / np.array(single_word_probs)[:, None]
    )
    assert p_empty + (
        single_word_probs @ np.linalg.inv(np.eye(2) - transitions)
    ).sum() == pytest.approx(1, abs=1e-5)


def test_token_counts_unigram_baseline_and_held_out_improvement(documents):
    generator = TextGenerator()
    phrases = [generator.text(3) for _ in range(60)]
    phrase_texts = [
        " ".join(generator.random.choices(phrases, k=25)) for _ in range(150)
    ]
    texts = assign_random_ids([*phrase_texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS])
    scores = index_by_id(
        score_documents(
            documents(texts), F.col("doc_id") % 3 != 0, SHORT_CHAIN, block_bytes=10_000
        )
    )

    tokens_by_doc = {
        doc_id: [*split_words(ascii_lower(text)), END] for doc_id, text in texts.items()
    }
    train_counts = Counter(
        token for doc_id in texts if doc_id % 3 for token in tokens_by_doc[doc_id]
    )
    smoothed_total = train_counts.total() + 0.1 * (len(train_counts) + 1)
    assert scores.keys() == texts.keys()
    for doc_id, row in scores.items():
        tokens = tokens_by_doc[doc_id]
        n_known = sum(token in train_counts for token in tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(tokens),
            n_known,
            train_counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(log10((train_counts[token] + 0.1) / smoothed_total) for token in tokens)
        )
        if texts[doc_id] in phrase_texts and not row.learnt:
            assert row.base_score * 0.7 < row.score < 0


def test_handles_dirty_and_empty_input_without_training_data(untidy):
    scores = index_by_id(
        score_documents(untidy, F.lit(None).cast("boolean"), SHORT_CHAIN)
    )
    assert {doc_id: (row.n_tokens, row.score) for doc_id, row in scores.items()} == {
        1: (41, 0),
        2: (41, 0),
        3: (1, 0),
    }
    assert score_documents(untidy.limit(0), F.lit(True), SHORT_CHAIN).count() == 0

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import EDGE_CASE_TEXTS, TextGenerator, index_by_id
from tickerlake.llm.quality import (
    SparseFeatures,
    Machine,
    Settings,
    fit_quality,
    loss_gradient,
    score_quality,
)
from tickerlake.llm.text_features import STRUCTURAL_FEATURES, text_features

BATCH = SparseFeatures(
    np.array([0, 2, 3, 5, 1, 2]),
    np.array([0.5, -1.0, 2.0, 0.3, 1.0, 0.7]),
    np.array([0, 4, 6]),
)


def make_small_model():
    return Machine(
        (), np.zeros(0), np.ones(0), np.random.default_rng(0).normal(size=(6, 4))
    )


def test_linear_time_score_matches_pairwise_sum():
    model = make_small_model()
    terms = model.parameters[BATCH.slots[:4]] * BATCH.values[:4, None]
    expected = terms[:, 0].sum() + sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))
    assert model.forward(BATCH)[0][0] == pytest.approx(expected)


def test_gradient_matches_finite_differences():
    model = make_small_model()
    targets = np.array([1, 0])

    def compute_loss():
        log_odds = model.forward(BATCH)[0]
        return np.mean(np.logaddexp(0, log_odds) - targets * log_odds)

    feature_indices, gradient = loss_gradient(model, BATCH, targets)
    for (row, column), derivative in np.ndenumerate(gradient):
        base_loss = compute_loss()
        model.parameters[feature_indices[row], column] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            derivative, abs=1e-4
        )


def test_structural_features_match_manual_calculation():
    *_, structural_features = text_features(
        pa.array(["other", "Go go go\n#1 x\n#1 x\n"])
    )
    actual = dict(zip(STRUCTURAL_FEATURES, structural_features[1], strict=True))
    expected = {
        "stutter_share": 1 / 7,
        "distinct_word_share": 4 / 7,
        "repeated_line_share": 0.2,
        "symbol_share": 0.1,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_learns_xor_feature_interaction(table):
    generator = TextGenerator()
    rows = [
        (n, generator.text(20) + [" tea", " coffee"][n % 2] * 8, n // 2 % 2)
        for n in range(800)
    ]
    edge_case_rows = [
        (n, text, [None, float("nan"), 1e300][n % 3])
        for n, text in enumerate(EDGE_CASE_TEXTS, start=1000)
    ]
    docs = table("doc_id bigint, text string, morning double", *rows, *edge_case_rows)
    labels = table(
        "doc_id bigint, quality int", *((n, n % 2 ^ n // 2 % 2) for n in range(600))
    )

    scores = index_by_id(
        score_quality(docs, fit_quality(docs, labels, metadata=["morning"]))
    )

    assert (
        np.mean(
            [(scores[n].score > 0.5) == n % 2 ^ n // 2 % 2 for n in range(600, 800)]
        )
        > 0.95
    )
    assert all(0 <= row.score <= 1 for row in scores.values())


def test_handles_dirty_and_empty_input(untidy):
    labels = untidy.select("doc_id", F.lit(1).alias("quality"))
    trained_model = fit_quality(untidy, labels, settings=Settings(steps=20))
    assert [
        row.score > 0.5
        for row in score_quality(untidy, trained_model).filter("doc_id = 1").collect()
    ] == [True, True]
    untrained_model = fit_quality(untidy.limit(0), labels)
    assert [row.score for row in score_quality(untidy, untrained_model).collect()] == [
        0.5
    ] * 6
    assert score_quality(untidy.limit(0), trained_model).collect() == []

"""Tests for toxicity scoring, using synthetic nonsense words in place of abusive language."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import EDGE_CASE_TEXTS, TextGenerator, index_by_id
from tickerlake.llm import toxicity
from tickerlake.llm.logistic import SparseRows, fit_logistic
from tickerlake.llm.toxicity import drop_toxic, fit_chain, score_toxicity
from tickerlake.llm.training import labelled_sample, sigmoid

LABELS_SCHEMA = "doc_id bigint, insult int, threat int, toxic int"


def make_text_with_stems(generator, *stems):
    words = generator.words(generator.random.randrange(30, 200))
    words += [stem + generator.text(1) for stem in stems for _ in range(3)]
    return " ".join(generator.random.sample(words, len(words)))


def test_classifier_chain_predicts_categories_on_held_out_texts(documents, table):
    generator = TextGenerator()
    true_labels = {doc_id: (doc_id % 7 == 0, doc_id % 11 == 0) for doc_id in range(900)}
    texts = {
        n: make_text_with_stems(generator, *["zorg"] * insult, *["vexq"] * threat)
        for n, (insult, threat) in true_labels.items()
    }
    labels_df = table(
        LABELS_SCHEMA,
        *(
            (n, int(a), int(b), int(a or b))
            for n, (a, b) in true_labels.items()
            if n < 600
        ),
    )
    chain = fit_chain(documents(texts), labels_df, ["insult", "threat", "toxic"])

    held_out = {n: texts[n] for n in range(600, 900)} | dict(
        enumerate(EDGE_CASE_TEXTS, start=1000)
    )
    held_out |= {
        -1: generator.text(20_000),
        -2: generator.text(20_000) + " zorga zorgo" * 4,
    }
    scored = index_by_id(score_toxicity(documents(held_out), chain))
    assert all(
        (scored[n].p_insult > 0.5, scored[n].p_threat > 0.5) == true_labels[n]
        for n in range(600, 900)
    )
    assert {n for n, row in scored.items() if row.rejected} == {-2} | {
        n for n in range(600, 900) if any(true_labels[n])
    }
    assert (chain.links[-1][-3:-1] > 1).all()


def test_overfitted_classifier_gets_low_downstream_weight():
    """Each row has a unique term, so the first classifier fits the training rows perfectly but cannot generalise."""
    row_indices = np.arange(120)
    labels = np.random.default_rng(0).integers(0, 2, 40).repeat(3)
    rates = SparseRows(row_indices, row_indices, np.full(120, 5.0), 120, 120)
    examples = {
        "rates": rates.pack(),
        "labels": [[y, y] for y in labels],
        "fold": row_indices % 3,
        "count": [1] * 120,
    }
    first_weights, second_weights = toxicity._fit_chain_classifiers(
        pa.table(examples), 2, np.ones((4, 120), bool), penalty=0.1
    )
    assert ((rates.scores(first_weights) > 0) == labels).all()
    assert abs(second_weights[-2]) < 0.5


def test_logistic_regression_converges_to_optimum():
    rng = np.random.default_rng(0)
    dense = rng.random((400, 6)) * (rng.random((400, 6)) < 0.4)
    targets = rng.random(400) < sigmoid(dense @ np.arange(-2, 4))
    sample_weights = rng.integers(0, 4, 400)
    inputs = SparseRows(*np.nonzero(dense), dense[dense > 0], 400, 6)
    weights = fit_logistic(inputs, targets, sample_weights, penalty=0.5)
    with_intercept = np.column_stack([dense, np.ones(400)])
    gradient = (
        sample_weights * (sigmoid(with_intercept @ weights) - targets) @ with_intercept
        + 0.5 * weights
    )
    assert gradient == pytest.approx(0, abs=0.05)


def test_labelled_sample_limits_size_and_handles_duplicate_and_null_labels(
    documents, table
):
    docs_df = documents(dict.fromkeys(range(50), "text"))
    dirty_labels_df = table(
        "doc_id bigint, toxic int",
        (1, 0),
        (1, 1),
        (2, None),
        (None, 1),
        (3, 0),
        (3, 0),
        (99, 1),
    )
    assert {
        n: row.labels
        for n, row in index_by_id(
            labelled_sample(docs_df, dirty_labels_df, ["toxic"], 9)
        ).items()
    } == {1: [1], 3: [0]}
    assert (
        labelled_sample(
            docs_df, docs_df.selectExpr("doc_id", "true AS toxic"), ["toxic"], 9
        ).count()
        == 9
    )


def test_handles_dirty_and_empty_tables(untidy, table):
    labels_df = table(LABELS_SCHEMA, (1, 0, 0, 0), (3, None, 0, 0))
    for docs_df in (untidy, untidy.limit(0)):
        chain = fit_chain(docs_df, labels_df, cues=toxicity.CATEGORY_KEYWORDS)
        assert drop_toxic(untidy, chain).collect() == untidy.collect()
    assert [row.rejected for row in score_toxicity(untidy, chain).collect()] == [
        False
    ] * 6
    assert score_toxicity(untidy.limit(0), chain).collect() == []

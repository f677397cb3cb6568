"""Tests comparing the tiled correlation jobs with the full NumPy matrix, using small blocks to force many tiles."""

import random
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.builders import sorted_rows
from tickerlake.operators.components import connected_components
from tickerlake.session import create_small_dataframe


def make_series_df(spark, vectors):
    return create_small_dataframe(
        spark, vectors.items(), "id string, values array<double>"
    )


def exact_correlations(vectors):
    non_constant = {
        name: values for name, values in vectors.items() if np.ptp(values) > 0
    }
    matrix = np.corrcoef(list(non_constant.values()))
    return {
        (a, b): matrix[i, j]
        for i, a in enumerate(non_constant)
        for j, b in enumerate(non_constant)
    }


@pytest.fixture(scope="module")
def vectors():
    """Return noise, a chain where only neighbours correlate, a constant, and scaled copies (a third of the series)."""
    rng = np.random.default_rng(0)
    noise = {f"n{i:02}": rng.normal(size=80) for i in range(20)}
    steps = rng.normal(size=(30, 80))
    chain = {f"chain{i:02}": steps[i : i + 10].sum(axis=0) for i in range(20)}
    scaled_copies = {f"é{i:02}": noise["n00"] * (i + 1) for i in range(20)}
    return noise | chain | scaled_copies | {"flat": np.full(80, 0.1)}


@pytest.mark.parametrize("links_per_task", [10, 1000])
def test_connected_components_on_path_and_star_graphs(
    table, many_partitions, monkeypatch, links_per_task
):
    monkeypatch.setattr(
        "tickerlake.operators.components.LINKS_PER_TASK", links_per_task
    )
    path_nodes = random.Random(0).sample(range(300), 300)
    edges_df = table(
        "a int, b int",
        *pairwise(path_nodes),
        *((999, leaf) for leaf in range(500, 700)),
        (5000, 5000),
    )
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 500) for node in [*range(501, 700), 999]
    ]
    assert sorted_rows(connected_components(edges_df)) == expected


@pytest.fixture(scope="module")
def unrelated(spark):
    """Return long noise series for which no tile can be pruned, and their size in bytes."""
    noise = np.random.default_rng(2).normal(size=(120, 2000))
    return (
        make_series_df(spark, {f"n{i}": values for i, values in enumerate(noise)}),
        noise.nbytes,
    )

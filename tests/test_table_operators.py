"""Tests for the ordering, reshaping and statistics operators."""

import math
import random
from datetime import date

import numpy as np
import pytest

from tests.builders import january_timestamp, sorted_rows
from tickerlake.operators import ordering, reshape, statistics
from tickerlake.operators.aggregate import summarise


def test_with_position_numbers_rows_across_partitions(spark, many_partitions):
    ranked_df = ordering.with_position(
        spark.range(500).selectExpr("id * 37 % 500 AS x"), "x DESC", "position"
    )
    assert sorted_rows(ranked_df) == [(x, 500 - x) for x in range(500)]


@pytest.mark.parametrize(("side", "step"), [("previous", -1), ("next", 1)])
def test_with_neighbour_crosses_partitions_but_not_groups(
    table, many_partitions, side, step
):
    rows = [(None, 0), (None, 1), *(("hot", x) for x in range(200)), ("lone", 0)]
    unordered_df = table("k string, x int", *random.Random(0).sample(rows, len(rows)))
    result_df = ordering.with_neighbour(unordered_df, ["k"], "x", ["x"], side)
    expected = [(k, x, x + step if (k, x + step) in rows else None) for k, x in rows]
    assert sorted_rows(result_df, "k", "x", f"{side}.x") == expected


def test_column_selection(table):
    df = table("A string, `b c-D` string, n int", ("", " ", 1))
    assert reshape.select_except(df, ["a", "N"], prefix="p_", suffix="_s").columns == [
        "p_b c-D_s"
    ]
    assert reshape.standardise_names(df).columns == ["a", "b_c_d", "n"]
    assert sorted_rows(reshape.empty_text_to_null(df)) == [(None, " ", 1)]


def test_union_relations(table):
    relations = {
        "one": table("id int, N string", (1, "x")),
        "two": table("n int, id int, c string", (7, 2, "c"), (8, 3, "d")),
    }
    assert sorted_rows(reshape.union_relations(relations, where="id < 3")) == [
        ("one", 1, "x", None),
        ("two", 2, "7", "c"),
    ]
    projected_df = reshape.union_relations(
        relations, exclude=["n", "C"], column_types={"ID": "double"}, source_column=None
    )
    assert projected_df.dtypes == [("id", "double")]
    assert reshape.union_relations(relations, include=["C"]).columns == [
        "source_relation",
        "c",
    ]
    with pytest.raises(ValueError, match="not both"):
        reshape.union_relations(relations, include=["id"], exclude=["n"])


def test_unpivot_keeps_null_values(table):
    unpivoted_df = reshape.unpivot(
        table("id int, a int, b date, c string", (1, -5, None, "gone")),
        keep=["ID"],
        remove=["C"],
    )
    assert sorted_rows(unpivoted_df) == [(1, "a", "-5"), (1, "b", None)]


def test_pivot_counts_non_matching_rows_as_zero(table):
    df = table(
        "k int, size string, x int",
        (1, "X Large-2", None),
        (2, "9 o'clock", 4),
        (2, "9 o'clock", 4),
    )
    count_exprs = reshape.pivot_aggregates("size", ["X Large-2", "9 o'clock"])
    sum_exprs = reshape.pivot_aggregates(
        "size", ["X Large-2", "9 o'clock"], then="x", distinct=True, prefix="x_"
    )
    pivoted_df = summarise(df, ["k"], count_exprs | sum_exprs)
    assert pivoted_df.columns == [
        "k",
        "x_large_2",
        "_9_oclock",
        "x_x_large_2",
        "x_9_oclock",
    ]
    assert sorted_rows(pivoted_df) == [(1, 1, 0, None, 0), (2, 0, 2, 0, 4)]


def test_box_statistics(table):
    df = table(
        "k int, x double", *((1, x) for x in (1.0, 1.0, 1.0, 101.0, None)), (2, 5.0)
    )
    stats = sorted_rows(
        statistics.box_statistics(df, ["k"], "x"),
        "k",
        "std",
        "q3",
        "whisker_high",
        "outlier_count",
    )
    assert stats == [(1, 50.0, 26.0, 26.0, 1), (2, None, 5.0, 5.0, 0)]


def test_approximate_quantiles_skip_nulls_and_merge_across_partitions(spark):
    df = spark.range(30_000, numPartitions=7).selectExpr(
        "id % 3 > 0 AS k", "if(k, id, NULL) AS x", "-5 AS same"
    )
    quantiles_df = statistics.approximate_quantiles(
        df, ["k"], ["x", "same"], {"low": 0.01, "mid": 0.5}
    )
    assert sorted_rows(quantiles_df) == [
        (False, "same", 10_000, -5, -5),
        (True, "same", 20_000, -5, -5),
        (True, "x", 20_000, pytest.approx(300, abs=5), pytest.approx(15_000, abs=5)),
    ]


def test_correlation_matrix_uses_complete_rows_and_returns_null_for_constants(table):
    df = table(
        "a double, b int, c double",
        (1.0, 6, 0.1),
        (2.0, 4, 0.1),
        (3.0, 2, 0.1),
        (9.0, 9, None),
    )
    cells = {
        a + b: (value, n)
        for a, b, value, n in sorted_rows(
            statistics.correlation_matrix(df, ["a", "b", "c"])
        )
    }
    assert cells["aa"] == (1, 3) and cells["ab"] == cells["ba"] == (
        pytest.approx(-1),
        3,
    )
    assert cells["ac"] == cells["cc"] == (None, 3)


def test_correlation_matrix_aggregates_each_row_once_per_column(spark, monkeypatch):
    columns = list("abcde")
    input_row_counts = []
    original_summarise = statistics.summarise

    def summarise_spy(input_df, *args):
        input_row_counts.append(input_df.count())
        return original_summarise(input_df, *args)

    monkeypatch.setattr(statistics, "summarise", summarise_spy)
    df = spark.range(200, numPartitions=3).selectExpr(
        *(f"hash(id, '{name}') AS {name}" for name in columns)
    )
    cells = [
        correlation
        for _, _, correlation, _ in sorted_rows(
            statistics.correlation_matrix(df, columns)
        )
    ]
    np.testing.assert_allclose(
        cells, np.corrcoef(sorted_rows(df), rowvar=False).ravel()
    )
    assert input_row_counts == [200 * len(columns)]


@pytest.mark.parametrize(
    "rows, correlations, row_count",
    [
        ([], [None] * 4, 0),
        ([(None, 1.0), (2.0, math.nan)], [None] * 4, 0),
        ([(1.0, 2.0)], [None] * 4, 1),
        ([(1.0, 2.0), (1.0, 2.0), (1.0, 5.0)], [None, None, None, 1], 3),
        ([(1e-200, 1.0), (2e-200, 2.0)], [None, None, None, 1], 2),
        ([(1.0, 1.0), (math.inf, 2.0)], [math.nan, math.nan, math.nan, 1], 2),
    ],
)
def test_correlation_matrix_returns_all_pairs_for_edge_cases(
    table, rows, correlations, row_count
):
    cells = sorted_rows(
        statistics.correlation_matrix(table("a double, b double", *rows), ["a", "b"])
    )
    assert [(a + b, n) for a, b, _, n in cells] == [
        (pair, row_count) for pair in ("aa", "ab", "ba", "bb")
    ]
    assert [correlation for _, _, correlation, _ in cells] == pytest.approx(
        correlations, nan_ok=True
    )


def test_histograms_match_numpy(table):
    values = np.random.default_rng(0).normal(size=300)
    bins_df = statistics.histograms(
        table("x double, same double", *((x, 2.0) for x in values)), ["x", "same"], 7
    )
    for name, column_values in {"x": values, "same": [2.0] * 300}.items():
        counts, edges = np.histogram(column_values, 7)
        actual = sorted_rows(
            bins_df.filter(f"feature = '{name}'"), "bin_low", "bin_high", "row_count"
        )
        np.testing.assert_allclose(
            actual, np.column_stack([edges[:-1], edges[1:], counts])
        )


def test_bucket_counts_handle_boundary_values(table):
    values = [
        -math.inf,
        -50.0,
        -1e-300,
        0.0,
        math.nextafter(50, 0),
        50.0,
        1e300,
        math.nan,
        None,
    ]
    buckets_df = statistics.bucket_counts(
        table("x double", *((x,) for x in values)), "x", -50, 50, 20
    )
    assert sorted_rows(buckets_df, "bucket", "row_count") == [
        (0, 1),
        (1, 1),
        (10, 1),
        (11, 1),
        (20, 1),
        (21, 2),
    ]


def test_value_frequencies_sort_nulls_last_on_ties(table):
    df = table("v string", (None,), ("b",), ("",), ("z",), ("z",))
    assert sorted_rows(statistics.value_frequencies(df, "v")) == [
        (1, "z", 2),
        (2, "", 1),
        (3, "b", 1),
        (4, None, 1),
    ]
    assert sorted_rows(statistics.value_frequencies(df, "v", max_values=1)) == [
        (1, "z", 2)
    ]


def test_null_profile_counts_nan_but_not_empty_strings(table):
    df = table("s string, x double", ("", math.nan), (None, None), ("None", 1.0))
    assert sorted_rows(statistics.null_profile(df)) == [("s", 3, 1), ("x", 3, 2)]
    assert sorted_rows(statistics.null_profile(df.limit(0))) == [
        ("s", 0, 0),
        ("x", 0, 0),
    ]

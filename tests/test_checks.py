"""Tests that each data quality check flags invalid rows and passes valid ones."""

from datetime import date

import pytest

from tests.builders import january_timestamp, sorted_rows, sorted_values
from tickerlake.operators import checks
from tickerlake.operators.aggregate import summarise


def test_duplicate_keys_include_nulls(table):
    df = table("a int, b int", (1, None), (1, None), (1, 2))
    assert sorted_rows(checks.repeated_keys(df, ["a", "b"])) == [(1, None, 2)]


def test_find_orphans_returns_each_unmatched_row_once(table):
    child_df = table("p int", (1,), (2,), (2,), (None,))
    parent_df = table("id bigint", (1,), (1,), (None,))
    assert sorted_values(checks.find_orphans(child_df, "p", parent_df, "id"), "p") == [
        2,
        2,
    ]


def test_find_orphans_matches_keys_across_numeric_types(table):
    assert sorted_values(
        checks.find_orphans(
            table("p int", (1,), (2,)), "p", table("id double", (1.0,)), "id"
        ),
        "p",
    ) == [2]


def test_stale_groups(table):
    df = table(
        "k string, t timestamp_ntz",
        ("old", january_timestamp(7, 23)),
        ("edge", january_timestamp(8, 1)),
        ("new", january_timestamp(1)),
        ("new", january_timestamp(9)),
    )
    assert sorted_values(
        checks.find_stale_groups(df, "t", "day", 2, january_timestamp(10, 6), ["k"]),
        "k",
    ) == ["edge", "old"]
    assert sorted_values(
        checks.find_stale_groups(
            df, "t", "day", 2, january_timestamp(10, 6), ["k"], ignore_time=True
        ),
        "k",
    ) == ["old"]
    assert checks.find_stale_groups(
        df.limit(0), "t", "day", 2, january_timestamp(10)
    ).isEmpty()


def test_compare_counts_includes_groups_missing_from_either_side(table):
    left_df = table("k string", *"aaeemm")
    right_df = table("k string", *"beemmm")
    comparison_df = checks.compare_counts(left_df, right_df, ["k"])
    assert sorted_rows(comparison_df) == [
        ("a", 2, 0, 2, 2, 1),
        ("b", 0, 1, 1, 0, 1),
        ("e", 2, 2, 0, 1, 0),
        ("m", 2, 3, 1, 0, 2),
    ]
    assert sorted_rows(summarise(comparison_df, [], checks.COUNT_FAILURES)) == [
        (4, 3, 4)
    ]
    assert sorted_rows(checks.compare_counts(left_df, right_df)) == [(6, 6, 0, 1, 0)]


def test_symmetric_difference_uses_set_semantics(table):
    left_df = table("x int", (None,), (1,), (1,), (2,), (3,))
    right_df = table("x int", (None,), (1,), (4,))
    diff_df = checks.symmetric_difference(left_df, right_df)
    assert sorted_rows(diff_df) == [
        ("a_minus_b", 2),
        ("a_minus_b", 3),
        ("b_minus_a", 4),
    ]
    assert sorted_rows(summarise(diff_df, [], checks.DIFFERENCE_FAILURES)) == [(4,)]


@pytest.mark.parametrize(
    ("options", "failing"),
    [
        ({}, ["empty", "null", "overlap"]),
        ({"allow_empty": True}, ["null", "overlap"]),
        ({"gaps": "not_allowed"}, ["empty", "gap", "null", "overlap"]),
        ({"gaps": "required"}, ["empty", "null", "overlap", "touch"]),
    ],
)
def test_conflicting_ranges(table, options, failing):
    second_ranges = [("overlap", 4, 9), ("touch", 5, 9), ("gap", 6, 9)]
    first_ranges = [(k, 1, 5) for k, _, _ in second_ranges]
    malformed_ranges = [("empty", 1, 1), ("null", 1, None)]
    df = table(
        "k string, lo int, hi int", *first_ranges, *second_ranges, *malformed_ranges
    )
    assert (
        sorted_values(
            checks.find_conflicting_ranges(df, "lo", "hi", ["k"], **options), "k"
        )
        == failing
    )


def test_sequence_breaks_without_grouping(spark, many_partitions):
    even_ids_df = spark.range(0, 400, 2).filter("id NOT IN (50, 200)")
    assert sorted_rows(checks.find_sequence_breaks(even_ids_df, "id", step=2)) == [
        (52, 48),
        (202, 198),
    ]


def test_sequence_breaks_in_calendar_units(table):
    months_df = table(
        "d date", *((date(2024, month, 1),) for month in (1, 4, 10)), (None,)
    )
    assert sorted_rows(checks.find_sequence_breaks(months_df, "d", 3, "month")) == [
        (date(2024, 10, 1), date(2024, 4, 1))
    ]

"""Tests for deduplication, merges, SCD Type 2 history and joins."""

import math
import random
from itertools import groupby, pairwise

import pytest

from tests.builders import january_timestamp, sorted_rows
from tickerlake.operators import dedupe, joins
from tickerlake.operators.history import merge_scd2_history
from tickerlake.session import checkpoint_dataframe

OBSERVATIONS_SCHEMA = "k string, state string, quote int, seen timestamp_ntz"


def extend(history_df, observations_df):
    return checkpoint_dataframe(
        merge_scd2_history(
            history_df, observations_df, ["k"], ["state"], "seen", "quote"
        )
    )


def test_first_per_key_keeps_whole_rows_and_null_keys(table):
    df = table(
        "k string, n int, v string",
        ("a", 1, "old"),
        ("a", 2, None),
        (None, 1, "x"),
        (None, 3, "y"),
    )
    assert sorted_rows(dedupe.first_per_key(df, ["k"], "n DESC")) == [
        (None, 3, "y"),
        ("a", 2, None),
    ]


def test_duplicate_audit_treats_null_and_nan_as_values(table):
    audit = dedupe.audit_duplicates(
        table("k string, x double", *[(None, math.nan)] * 3, (None, None), ("a", 1.0))
    )
    assert sorted_rows(audit.repeated, "k", "copies", "surplus") == [(None, 3, 2)]
    assert (audit.total_surplus, audit.distinct_rows.count()) == (2, 3)


def test_scd2_merge_creates_one_version_per_change(table):
    observations_df = table(
        OBSERVATIONS_SCHEMA,
        *[("same", "x", day, january_timestamp(day)) for day in (1, 2, 3)],
        *[
            ("back", state, 0, january_timestamp(day))
            for day, state in enumerate("xyx", start=1)
        ],
        *[
            ("filled", None, 0, january_timestamp(1)),
            ("filled", None, 0, january_timestamp(2)),
            ("filled", "", 0, january_timestamp(3)),
        ],
        *[
            ("twice", "loser", 2, january_timestamp(2)),
            ("twice", "winner", 1, january_timestamp(2)),
        ],
    )
    assert sorted_rows(
        extend(None, observations_df), "k", "valid_from", "valid_to", "state", "quote"
    ) == [
        ("back", january_timestamp(1), january_timestamp(2), "x", 0),
        ("back", january_timestamp(2), january_timestamp(3), "y", 0),
        ("back", january_timestamp(3), None, "x", 0),
        ("filled", january_timestamp(1), january_timestamp(3), None, 0),
        ("filled", january_timestamp(3), None, "", 0),
        ("same", january_timestamp(1), None, "x", 1),
        ("twice", january_timestamp(2), None, "winner", 1),
    ]


def test_scd2_merge_is_idempotent_and_independent_of_batching(table):
    rng = random.Random(3)
    keys = [f"k{n:02}" for n in range(1, 60)]
    timestamps = [january_timestamp(*divmod(hour, 24)) for hour in range(121)]
    load_times = {
        key: rng.sample(timestamps[:-1], count)
        for count, key in enumerate(keys, start=1)
    }
    rows = [
        (key, rng.choice(["x", "x", "x", "y", None]), 0, load_time)
        for key in keys
        for load_time in load_times[key]
    ]
    expected = []
    for key in keys:
        ordered = sorted((row for row in rows if row[0] == key), key=lambda row: row[3])
        starts = [next(run)[3] for _, run in groupby(ordered, key=lambda row: row[1])]
        expected += [
            (key, start, end, start == starts[0])
            for start, end in pairwise([*starts, None])
        ]

    for batches in ([(0, 120)], [(0, 40), (40, 41), (0, 90), (90, 120), (20, 60)]):
        history_df = None
        for start_hour, end_hour in batches:
            batch = (
                row
                for row in rows
                if timestamps[start_hour] <= row[3] < timestamps[end_hour]
            )
            history_df = extend(history_df, table(OBSERVATIONS_SCHEMA, *batch))
        assert (
            sorted_rows(history_df, "k", "valid_from", "valid_to", "is_first_version")
            == expected
        )


@pytest.mark.parametrize(
    ("moment", "expected"), [("start", [1, 1, 3, 4]), ("end", [1, 3, 3, 4])]
)
def test_as_of_join_on_version_change_date(table, moment, expected):
    bounds = [
        january_timestamp(1),
        january_timestamp(2, 6),
        january_timestamp(2, 9),
        january_timestamp(4),
        january_timestamp(30),
    ]
    versions_df = table(
        "k string, version int, valid_from timestamp_ntz, valid_to timestamp_ntz",
        *(("a", n, bounds[n - 1], bounds[n]) for n in range(1, 5)),
    )
    daily_rows = [("a", january_timestamp(day).date()) for day in range(1, 5)]
    facts_df = table(
        "k string, day date",
        ("a", None),
        *daily_rows,
        ("b", january_timestamp(1).date()),
    )
    joined_df = joins.join_as_of(facts_df, versions_df, ["k"], "day", moment)
    assert [version for _, _, version in sorted_rows(joined_df)] == [
        None,
        *expected,
        None,
    ]

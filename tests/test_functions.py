import hashlib
import math
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tickerlake.functions import arithmetic, casts, geo, keys, sql, urls
from tickerlake.functions.calendars import MARKET_CALENDAR
from tickerlake.session import create_small_dataframe


def evaluate(spark, expression, schema, rows):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        value
        for (value,) in create_small_dataframe(spark, rows, schema)
        .selectExpr(expression)
        .collect()
    ]


def round_to_four_places(value):
    if not abs(value) < 1e14:
        return None
    return Decimal(repr(value)).quantize(Decimal("0.0001"), ROUND_HALF_UP)


@pytest.mark.parametrize(
    "value",
    [
        None,
        True,
        -7,
        0.1,
        Decimal("1.50"),
        "it's \\ ${x} {y}\n",
        date(2024, 2, 29),
        datetime(2024, 1, 2, 3, 4, 5, 6),
    ],
)
def test_sql_literals_round_trip(spark, value):
    assert spark.sql(f"SELECT {sql.literal(value)}").first()[0] == value


def test_fixed_point_rounds_ties_and_adjacent_floats_using_shortest_repr(spark):
    ties = (
        np.random.default_rng(1).integers(-(10**11), 10**11, 3000)
        // 10 ** (np.arange(3000) % 9)
        + 0.5
    ) / 1e4
    values = np.concatenate(
        [
            ties,
            np.nextafter(ties, 0),
            np.nextafter(ties, np.inf),
            ties.astype(np.float32),
        ]
    ).tolist()
    assert evaluate(spark, casts.to_fixed_point("x"), "x double", values) == [
        round_to_four_places(x) for x in values
    ]


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.floats(), min_size=30, max_size=60))
def test_fixed_point_handles_any_double(spark, values):
    assert evaluate(spark, casts.to_fixed_point("x"), "x double", values) == [
        round_to_four_places(x) for x in values
    ]


def test_parse_bigint(spark):
    valid = {
        "12.0": 12,
        "2.5": 2,
        "3.5": 4,
        "-2.7": -3,
        "1.2E+09": 1_200_000_000,
        " 7 ": 7,
        "1e-999": 0,
    }
    valid[str(2**63 - 1)] = 2**63 - 1
    invalid = [
        "None",
        "nan",
        "inf",
        "1,250",
        "-",
        "",
        "1d",
        "0x10",
        "1e999",
        str(2**63),
        "9" * 21,
        None,
    ]
    assert evaluate(spark, casts.parse_bigint("x"), "x string", [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_parse_double(spark):
    inputs = ["2.5", "-1e3", ".5", "nan", "Infinity", "1f", "1e999"]
    assert evaluate(spark, casts.parse_double("x"), "x string", inputs) == [
        2.5,
        -1000.0,
        0.5,
        *[None] * 4,
    ]


def test_parse_iso_date_requires_strict_format(spark):
    inputs = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        "2024-02-09\n",
        "2024-02-09 00:00",
        "0000-01-01",
        "2024",
        "None",
    ]
    assert evaluate(spark, casts.parse_iso_date("x"), "x string", inputs) == [
        date(2024, 2, 29),
        *[None] * 7,
    ]


def test_date_keys_are_null_outside_calendar_range(spark):
    dates = [
        date(1999, 12, 31),
        date(2000, 1, 1),
        date(2030, 12, 31),
        date(2031, 1, 1),
        None,
    ]
    assert evaluate(spark, MARKET_CALENDAR.key("x"), "x date", dates) == [
        None,
        20000101,
        20301231,
        None,
        None,
    ]


def test_surrogate_keys(spark):
    schema = "a string, b string, c string"
    rows = [("a", "b", "c"), ("a", None, "c")]
    assert evaluate(spark, keys.surrogate_key(["a", "b", "c"]), schema, rows) == [
        hashlib.md5(text.encode()).hexdigest()
        for text in ("a-b-c", f"a-{keys.NULL_TOKEN}-c")
    ]
    without_token = evaluate(
        spark, keys.surrogate_key(["a", "b", "c"], null_token=""), schema, rows
    )
    assert without_token[1] == hashlib.md5(b"a--c").hexdigest()


def test_fingerprint_avoids_concatenation_collisions(spark):
    rows = [("a", None), (None, "a"), ("a", ""), ("", "a"), ("a", "null"), (None, None)]
    assert len(
        set(evaluate(spark, keys.fingerprint(["x", "y"]), "x string, y string", rows))
    ) == len(rows)


def test_safe_arithmetic(spark):
    schema = "a int, b int"
    rows = [(None, None), (None, 2), (6, 0), (7, 2)]
    assert evaluate(spark, arithmetic.safe_add("a", "b"), schema, rows) == [0, 2, 6, 9]
    assert evaluate(spark, arithmetic.safe_subtract("a", "b"), schema, rows) == [
        0,
        -2,
        6,
        5,
    ]
    assert evaluate(spark, arithmetic.safe_divide("a", "b"), schema, rows) == [
        None,
        None,
        None,
        3.5,
    ]


def test_great_circle_distance(spark):
    rows = [
        (10, 20, 10, 20),
        (0, 0, 0, 180),
        (0, 179.5, 0, -179.5),
        (None, 0, 0, 0),
        (math.inf, 0, 0, 0),
    ]
    miles = evaluate(
        spark,
        geo.great_circle_distance(*"abcd"),
        "a double, b double, c double, d double",
        rows,
    )
    assert miles == [
        0,
        pytest.approx(3961 * math.pi),
        pytest.approx(3961 * math.pi / 180),
        None,
        None,
    ]
    with pytest.raises(ValueError):
        geo.great_circle_distance(*"abcd", unit="yards")


@pytest.mark.parametrize(
    ("url", "parts"),
    [
        ("https://a.example:81/x/y#top?src=n&z=1", ("a.example:81", "x/y#top", "n")),
        ("b.example?src=", ("b.example", "", None)),
        ("android-app://c.example/", ("c.example", "/c.example/", None)),
        ("d.example/?my_src=2", ("d.example", "", "2")),
    ],
)
def test_url_parts(table, url, parts):
    parsed_df = table("u string", (url,)).selectExpr(
        urls.url_host("u"), urls.url_path("u"), urls.url_parameter("u", "src")
    )
    assert parsed_df.first() == parts

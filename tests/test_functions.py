import random
from datetime import date, datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct

from tests.helpers import utc_ts, evaluate_expression
from wattweave.functions import numbers, timestamps, topics

BERLIN_TZ = "Europe/Berlin"


def test_round_half_even_and_round_exact_differ_on_decimal_ties():
    values = [0.25, 0.35, 0.45, -0.04, None]
    assert evaluate_expression(
        "x double", values, numbers.round_half_even(col("x"), 1)
    ) == [0.2, 0.4, 0.4, 0.0, None]
    assert evaluate_expression(
        "x double", values, numbers.round_exact(col("x"), 1)
    ) == [0.2, 0.3, 0.5, 0.0, None]


@pytest.mark.parametrize("decimals", [1, 3])
def test_round_exact_matches_python_round(decimals):
    rng = random.Random(decimals)
    values = [
        rng.randrange(-(10**8), 10**8) * 5 / 10 ** (decimals + 1) for _ in range(20_000)
    ] + [1e300, -1e17]
    rounded = evaluate_expression(
        "x double", values, numbers.round_exact(col("x"), decimals)
    )
    assert rounded == [round(value, decimals) for value in values]


def test_round_half_away_rounds_decimal_ties_away_from_zero():
    values = [0.005, -0.005, 1.005, 1.0049999, -0.001, 1e300]
    rounded = evaluate_expression(
        "x double", values, numbers.round_half_away(col("x"), lit(2))
    )
    assert rounded == [0.01, -0.01, 1.01, 1.0, 0.0, 1e300]


def test_clip_lower_preserves_null():
    assert evaluate_expression(
        "x double", [-1.0, 2.0, None], numbers.clip_lower(col("x"))
    ) == [0.0, 2.0, None]


def test_format_plain_decimal_uses_shortest_form_without_exponent():
    rng = random.Random(1)
    values = [
        80.0,
        0.0005,
        -0.0,
        1e7,
        2e23,
        1e-3,
        0.1 + 0.2,
        5e-324,
        -123456789.125,
        2.82879384806159e17,
    ]
    values += [
        round(rng.uniform(-1, 1), rng.randrange(16)) * 10.0 ** rng.randrange(-9, 10)
        for _ in range(5000)
    ]
    formatted = evaluate_expression(
        "x double", [*values, None], numbers.format_plain_decimal(col("x"))
    )
    assert formatted == [
        *(np.format_float_positional(value, trim="0") for value in values),
        None,
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=50))
def test_plain_decimal_round_trip_is_lossless(values):
    formatted = numbers.format_plain_decimal(col("x"))
    assert (
        evaluate_expression("x double", values, numbers.parse_plain_decimal(formatted))
        == values
    )


def test_parse_local_timestamp_uses_offset_before_dst_transition():
    cases = {
        "2024-03-16T06:44:08": utc_ts("2024-03-16 05:44:08"),
        "2024-03-31T02:30:00": utc_ts("2024-03-31 01:30"),
        "2024-10-27T02:30:00": utc_ts("2024-10-27 00:30"),
        "1970-01-01T00:00:05": utc_ts("1969-12-31 23:00:05"),
    }
    assert evaluate_expression(
        "t string", cases, timestamps.parse_local_timestamp(col("t"), BERLIN_TZ)
    ) == list(cases.values())


def test_parse_local_timestamp_returns_null_for_malformed_input():
    malformed = [
        "2023-02-29T00:00:00",
        "2024-03-16T24:00:00",
        "2024-03-16T06:44:60",
        "2024-03-16 06:44:08",
    ]
    malformed += [
        "2024-3-16T06:44:08",
        "2024-03-16T06:44:08Z",
        "2024-03-16T06:44:08\n",
        "0000-01-01T00:00:00",
        "",
        None,
    ]
    assert set(
        evaluate_expression(
            "t string", malformed, timestamps.parse_local_timestamp(col("t"), BERLIN_TZ)
        )
    ) == {None}


def test_local_time_extraction_and_formatting():
    instants = [
        utc_ts("2024-10-26 22:00"),
        utc_ts("2024-10-27 00:30"),
        utc_ts("2024-10-27 01:30"),
        utc_ts("1969-12-31 22:59:59"),
    ]
    time_fields = struct(
        timestamps.local_day("t", BERLIN_TZ),
        timestamps.local_hour("t", BERLIN_TZ),
        timestamps.format_local_timestamp("t", BERLIN_TZ),
        timestamps.format_utc_timestamp("t"),
    )
    assert [
        tuple(row.values())
        for row in evaluate_expression("t timestamp", instants, time_fields)
    ] == [
        (date(2024, 10, 27), 0, "2024-10-27 00:00:00", "2024-10-26T22:00:00Z"),
        (date(2024, 10, 27), 2, "2024-10-27 02:30:00", "2024-10-27T00:30:00Z"),
        (date(2024, 10, 27), 2, "2024-10-27 02:30:00", "2024-10-27T01:30:00Z"),
        (date(1969, 12, 31), 23, "1969-12-31 23:59:59", "1969-12-31T22:59:59Z"),
    ]


def test_floor_time_rounds_down_before_epoch():
    floored = evaluate_expression(
        "t timestamp", [utc_ts("1969-12-31 23:59:59.5")], timestamps.floor_time("t", 60)
    )
    assert floored == [utc_ts("1969-12-31 23:59")]


def test_epoch_to_timestamp_truncates_fractions_and_nulls_out_of_range_years():
    seconds = [1718013605.9, 253402300800.0, -62135596801.0, 1e300]
    assert evaluate_expression(
        "s double", seconds, timestamps.epoch_to_timestamp(col("s"))
    ) == [utc_ts("10:00:05"), None, None, None]


def test_timestamp_lit_rejects_naive_datetime():
    with pytest.raises(ValueError, match="time zone"):
        timestamps.timestamp_lit(datetime(2024, 1, 1))


@pytest.mark.parametrize(
    ("topic_filter", "matching"),
    [
        ("a/+", ["a/b", "a/"]),
        ("a/#", ["a", "a/b", "a/", "a/b/c"]),
        ("+/b", ["a/b", "/b"]),
        ("#", ["a", "a/b", "a/", "a/b/c", "/b", "ab", "a.b"]),
        ("$SYS/#", ["$SYS/b"]),
        ("a.b", ["a.b"]),
    ],
)
def test_topic_filter_matching(topic_filter, matching):
    topic_names = ["a", "a/b", "a/", "a/b/c", "/b", "ab", "a.b", "$SYS/b"]
    matches = evaluate_expression(
        "topic string", topic_names, topics.topic_matches("topic", topic_filter)
    )
    assert [
        name for name, matched in zip(topic_names, matches, strict=True) if matched
    ] == matching


def test_wildcards_must_occupy_entire_topic_level():
    valid, invalid = ["#", "+", "/", "a/+/#", "+/+", "a\n"], [
        "",
        "a+",
        "+a/b",
        "#/a",
        "a/#/",
        "a/b#",
        "##",
        "#\n",
    ]
    assert (
        evaluate_expression("f string", valid + invalid, topics.is_valid_filter("f"))
        == [True] * 6 + [False] * 8
    )
    with pytest.raises(ValueError, match="malformed"):
        topics.topic_matches("topic", "#/a")


def test_device_placeholder_matches_exactly_one_topic_level():
    topic_names = [
        "tele/m 1/SENSOR",
        "tele//SENSOR",
        "tele/a/b/SENSOR",
        "tele/m/SENSOR\n",
        "Tele/m/SENSOR",
    ]
    devices = evaluate_expression(
        "topic string",
        topic_names,
        topics.extract_topic_device("topic", "tele/{device}/SENSOR"),
    )
    assert devices == ["m 1", "", None, None, None]
    assert evaluate_expression(
        "topic string", ["a//c", "a"], topics.get_topic_level("topic", 2)
    ) == ["c", None]

"""Test the column expression helpers."""

import math
import random
import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from rainlane.functions import distributions, geo, times, values
from rainlane.operators.frames import create_literal_df
from tests.odd_tables import INFINITY, NAN, EDGE_CASE_TIMESTAMPS


def evaluate(spark, expression, inputs, data_type="string"):
    df = create_literal_df(spark, [(value,) for value in inputs], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def parse_timestamp_reference(text):
    parts = re.fullmatch(
        r" *(\d{4})-(\d\d?)-(\d\d?)(?:[ T](\d\d):(\d\d):(\d\d)(?:\.(\d+))?)? *",
        text or "",
        re.ASCII,
    )
    try:
        return datetime(
            *[int(part or 0) for part in parts.groups()[:6]],
            int((parts[7] or "").ljust(6, "0")[:6]),
        )
    except (AttributeError, ValueError):
        return None


def test_timestamp_parsing_matches_strict_reference_parser(spark):
    # Fuzz valid timestamps with up to three character substitutions, deletions or insertions.
    rng = random.Random(1)
    texts = list(EDGE_CASE_TIMESTAMPS)
    valid_timestamps = [
        "2020-02-29 23:59:59",
        "2016-03-13T02:30:00",
        "2014-7-1",
        "2019-1-12 10:00:05.25",
    ]
    for _ in range(20_000):
        characters = list(rng.choice(valid_timestamps))
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(characters))
            characters[index : index + rng.randrange(2)] = rng.choice(
                ["", *"0123569 -:.T+Z\t٣"]
            )
        texts.append("".join(characters))
    expected = [parse_timestamp_reference(text) for text in texts]
    assert evaluate(spark, times.parse_timestamp("x"), texts) == expected
    assert evaluate(spark, times.parse_date("x"), texts) == [
        timestamp and timestamp.date() for timestamp in expected
    ]


def test_custom_formats_and_timestamp_inputs_preserve_times_in_dst_gap(spark):
    dst_gap_time = datetime(2016, 3, 13, 2, 30)
    parsed = times.parse_timestamp("x", ["M/d/yyyy H:mm"])
    texts = ["3/13/2016 2:30", "2016-03-13 02:30:00", "13/13/2016 2:30"]
    assert evaluate(spark, parsed, texts) == [dst_gap_time, dst_gap_time, None]
    assert evaluate(
        spark, times.parse_timestamp("x"), [dst_gap_time], "timestamp_ntz"
    ) == [dst_gap_time]


def test_year_prefilter_keeps_all_timestamps_in_range(spark):
    texts = [
        "2015-12-31",
        "2016-1-1",
        "  2018-01-01",
        "2021-9-30",
        "2021-12-31 23:59:59",
        "2022-01-01",
    ]
    assert evaluate(spark, times.may_be_in_years(F.col("x"), 2016, 2021), texts) == [
        False,
        *[True] * 4,
        False,
    ]


def test_seasons_start_in_december(spark):
    expected = (
        ["Winter"] * 2
        + ["Spring"] * 3
        + ["Summer"] * 3
        + ["Fall"] * 3
        + ["Winter", None]
    )
    assert (
        evaluate(spark, times.season(F.col("x")), [*range(1, 13), None], "int")
        == expected
    )


def test_formats_dates_without_zero_padding(spark):
    assert evaluate(
        spark, times.format_unpadded_date(F.col("x")), [date(2014, 7, 1), None], "date"
    ) == ["2014-7-1", None]


def test_durations_ignore_dst_transitions(spark):
    minutes = times.minutes_between(
        F.expr("TIMESTAMP_NTZ '2016-03-13 01:00:00'"), times.parse_timestamp("x")
    )
    assert evaluate(
        spark, minutes, ["2016-03-13 04:00:30", "2016-03-13 00:59:59.4"]
    ) == pytest.approx([180.5, -0.01])


def test_non_finite_values_become_null(spark):
    numbers = [1.5, NAN, -INFINITY, None]
    assert evaluate(spark, values.finite_or_null(F.col("x")), numbers, "double") == [
        1.5,
        None,
        None,
        None,
    ]
    assert evaluate(spark, values.nan_to_null(F.col("x")), numbers, "double") == [
        1.5,
        None,
        -INFINITY,
        None,
    ]


def test_numeric_parsers_accept_only_plain_notation(spark):
    texts = ["-4", "1982.0", ".5", "1e3", "NaN", "7d", "", "99999999999"]
    assert evaluate(spark, values.parse_integer(F.col("x")), texts) == [-4, *[None] * 7]
    assert evaluate(spark, values.parse_decimal(F.col("x")), texts) == [
        -4,
        1982,
        0.5,
        *[None] * 4,
        99999999999,
    ]


def test_rate_is_null_for_zero_or_null_population(spark):
    assert evaluate(
        spark, values.rate_per_100k(F.lit(3), F.col("x")), [200_000, 0, None], "long"
    ) == [1.5, None, None]


def test_tail_probabilities_match_closed_forms(spark):
    points, x = [0.0, 0.5, 3.0, 30.0], F.col("x")
    cases = [
        (
            distributions.student_t_two_sided(x, F.lit(1.0)),
            lambda t: 1 - 2 * math.atan(t) / math.pi,
        ),
        (
            distributions.f_upper_tail(x, F.lit(2.0), F.lit(500.0)),
            lambda f: (1 + f / 250) ** -250,
        ),
        (distributions.normal_two_sided(-x), lambda z: math.erfc(z / math.sqrt(2))),
    ]
    for expression, closed_form in cases:
        expected = [closed_form(point) for point in points]
        assert evaluate(spark, expression, points, "double") == pytest.approx(
            expected, rel=1e-9, abs=0
        )


def test_student_t_handles_large_samples_and_extreme_tails(spark):
    p_value = distributions.student_t_two_sided(F.col("x"), F.lit(1e11))
    assert evaluate(spark, p_value, [1.959964, 37.5, None], "double") == [
        pytest.approx(0.05, rel=1e-4),
        0.0,
        None,
    ]


def test_great_circle_distance_handles_antimeridian_and_antipodes(spark):
    distance = geo.great_circle_km(F.lit(0.0), F.lit(179.5), F.lit(0.0), F.col("x"))
    expected = [math.radians(1) * 6371, math.pi * 6371]
    assert evaluate(spark, distance, [-179.5, -0.5], "double") == pytest.approx(
        expected
    )

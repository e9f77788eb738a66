"""Tests for building the city-day panel from raw accidents, using hand-computed expected values."""

import math
import random
from datetime import date, timedelta

import pytest

from rainlane.operators.accidents import (
    filter_accidents_by_years,
    clean_accidents,
    parse_accident_dates,
)
from rainlane.operators.city_days import (
    CITY_KEYS,
    city_day_counts,
    aggregate_station_city_days,
)
from rainlane.operators.demographics import with_demographics
from rainlane.operators.frames import create_literal_df
from rainlane.operators.history import (
    with_prior_mean,
    with_history_features_for_duplicates,
)
from rainlane.operators.nearest_station import find_nearest_stations
from rainlane.operators.panel import build_panel
from rainlane.operators.weather import (
    city_readings,
    deduplicate_daily_weather,
    with_weather,
    with_weather_flags,
)
from rainlane.sources.raw_files import DEFAULT_STATIONS
from rainlane.sources.tables import ACCIDENT_CORE_SCHEMA
from tests.support import assert_same_rows

ACCIDENTS = [
    ("A-1", "2016-07-03 08:00:00", "Houston", "TX", 2),
    ("A-2", "2016-07-03 23:59:59", "Houston", "TX", 3),
    ("A-3", "2016-07-04 00:00:00", "Houston", "TX", 2),
    (None, "2016-07-04 06:00:00", "Houston", "TX", 4),
    ("A-4", "2016-07-07 09:00:00", "Houston", "TX", 1),
    ("A-5", "2016-07-07 10:00:00", "Houston", "TX", None),
    ("A-6", "2018-01-15 12:00:00", "Seattle", "WA", 4),
    ("A-7", "2021-12-31 12:00:00", "Jacksonville", "FL", 2),
    ("A-8", "2021-12-30 12:00:00", "Jacksonville", "NC", 2),
    ("A-9", "2016-13-40 00:00:00", "Houston", "TX", 2),
    ("A-10", "2015-06-30 12:00:00", "Houston", "TX", 2),
    ("A-11", "2016-07-03 12:00:00", "Dallas", "TX", 2),
]


@pytest.fixture
def accidents(spark):
    return create_literal_df(spark, ACCIDENTS, ACCIDENT_CORE_SCHEMA)


@pytest.fixture
def stations(spark):
    return create_literal_df(
        spark, DEFAULT_STATIONS, "station string, city string, state string"
    )


def ids(df):
    return {row.accident_id for row in df.collect()}


def test_accident_filters_differ_in_year_range_and_null_severity(accidents, stations):
    common_ids = {"A-1", "A-2", "A-3", None, "A-4", "A-7", "A-8"}
    assert ids(clean_accidents(accidents, stations)) == common_ids | {"A-6"}
    assert ids(filter_accidents_by_years(accidents, stations)) == common_ids | {"A-5"}
    assert ids(
        clean_accidents(accidents, stations, years=(2019, 2021), paired=True)
    ) == {"A-7"}


def test_history_features_span_date_gaps_and_states(accidents, stations):
    panel_df = with_prior_mean(
        build_panel(aggregate_station_city_days(accidents, stations))
    )
    actual_df = panel_df.drop("city", "year", "month", "is_weekend", "season")
    assert_same_rows(
        actual_df,
        [
            ("TX", date(2016, 7, 3), 2, 2.5, 3, 1, 6, None, 2.0, None),
            ("TX", date(2016, 7, 4), 1, 3.0, 4, 1, 0, 2.0, 1.5, 2.0),
            ("TX", date(2016, 7, 7), 1, 1.0, 1, 0, 3, 1.0, 4 / 3, 1.5),
            ("NC", date(2021, 12, 30), 1, 2.0, 2, 0, 3, None, 1.0, None),
            ("FL", date(2021, 12, 31), 1, 2.0, 2, 0, 4, 1.0, 1.0, 1.0),
            ("WA", date(2018, 1, 15), 1, 4.0, 4, 1, 0, None, 1.0, None),
        ],
    )


def test_city_keys_separate_cities_with_same_name(accidents, stations):
    panel_df = build_panel(
        aggregate_station_city_days(accidents, stations), city_keys=CITY_KEYS
    )
    assert panel_df.filter("state = 'FL'").first().accident_count_lag1 is None


def test_counts_non_null_severities_when_id_column_is_missing(accidents):
    daily_df = city_day_counts(
        parse_accident_dates(accidents.drop("accident_id"))
    ).filter("city = 'Houston' AND date > '2016'")
    assert [row.accident_count for row in daily_df.orderBy("date").collect()] == [
        2,
        2,
        1,
    ]


def test_weather_join_uses_available_columns_and_suffixes_collisions(
    spark, accidents, stations
):
    schema = "station string, line_no long, obs_date string, actual_mean_temp int"
    readings_df = create_literal_df(
        spark, [("KSEA", 2, "2018-1-15", 40), ("KSEA", 1, "2018-01-15", 41)], schema
    )
    weather_df = deduplicate_daily_weather(city_readings(readings_df, stations))
    joined_df = with_weather(
        with_weather(aggregate_station_city_days(accidents, stations), weather_df),
        weather_df,
    )
    assert_same_rows(
        joined_df.filter("temperature IS NOT NULL").select(
            "city", "temperature_weather"
        ),
        [("Seattle", 41.0)],
    )
    assert "is_rainy" not in with_weather_flags(joined_df).columns


def test_weather_flags(spark):
    rows = [(0.0, 0.1, 5.0), (0.01, 0.0, 4.9), (None, None, None), (0.0, 0.0, 0.9)]
    df = create_literal_df(
        spark, rows, "precipitation double, snow double, visibility double"
    )
    known_flags = [(0, 1, 0, 0), (1, 0, 1, 0), (0, 0, 1, 1)]
    assert_same_rows(
        with_weather_flags(df, fog_miles=1).drop(*df.columns), [*known_flags, (0,) * 4]
    )
    assert_same_rows(
        with_weather_flags(df, 1, keep_unknown=True).drop(*df.columns),
        [*known_flags, (None,) * 4],
    )
    with pytest.raises(ValueError):
        with_weather_flags(df, fog_miles=6)


def test_demographics_join_omits_rate_without_population(spark, accidents, stations):
    census_df = create_literal_df(
        spark, [("Seattle", "OR", 3)], "city string, state string, parks int"
    )
    daily_df = aggregate_station_city_days(accidents, stations)
    joined_df = with_demographics(daily_df, census_df)
    assert joined_df.columns == [*daily_df.columns, "state_demo", "parks"]
    assert_same_rows(
        joined_df.filter("parks > 0").select("state", "state_demo"), [("WA", "OR")]
    )


def test_history_features_with_duplicate_dates_match_sequential_reference(
    spark, as_if_large
):
    rng, rows = random.Random(5), []
    for offset in range(40):
        count = rng.randrange(50)
        repeats = rng.choice([1, 1, 2, 6, 7, 8, 90])
        rows += [
            ("Alder", "AA", date(2020, 1, 1) + timedelta(offset), i // 2, count)
            for i in range(repeats)
        ]
    counts = [float(row[-1]) for row in rows]
    windows = [counts[max(0, i - 6) : i + 1] for i in range(len(rows))]
    expected = [
        (*row, lag, sum(window) / len(window))
        for row, lag, window in zip(rows, [None, *counts], windows)
    ]
    df = create_literal_df(
        spark,
        rows,
        "city string, state string, date date, tie int, accident_count long",
    )
    assert_same_rows(
        with_history_features_for_duplicates(df.repartition(4), ["tie"]), expected
    )


def test_nearest_station_matches_brute_force_search(spark):
    rng = random.Random(11)

    def sample_uniform_point():
        return rng.uniform(-90, 90), rng.uniform(-180, 180)

    def sample_clustered_point():
        return rng.gauss(45, 0.01), rng.gauss(0, 0.01)

    def haversine(a, b):
        (lat, lng), (to_lat, to_lng) = map(math.radians, a), map(math.radians, b)
        return (
            math.sin((lat - to_lat) / 2) ** 2
            + math.cos(lat) * math.cos(to_lat) * math.sin((lng - to_lng) / 2) ** 2
        )

    points = [
        sampler()
        for sampler in (sample_uniform_point, sample_clustered_point)
        for _ in range(150)
    ]
    points += [(10.0, -179.99)] * 20 + [(90.0, 180.0)]
    station_coords = {f"S{i:03d}": point for i, point in enumerate(points)}
    city_coords = [
        sampler()
        for sampler in (sample_uniform_point, sample_clustered_point)
        for _ in range(100)
    ]
    city_coords += [(10.0, 179.99), (89.99, -20.0), (-90.0, 0.0)]
    city_rows = [(str(i), "AA", *point) for i, point in enumerate(city_coords)]
    nearest_df = find_nearest_stations(
        create_literal_df(
            spark, city_rows, "city string, state string, lat double, lng double"
        ),
        create_literal_df(
            spark,
            [(code, *point) for code, point in station_coords.items()],
            "station string, lat double, lng double",
        ),
        per_cell=16,
    )
    expected = [
        (
            str(i),
            min(
                station_coords, key=lambda code: haversine(point, station_coords[code])
            ),
        )
        for i, point in enumerate(city_coords)
    ]
    assert_same_rows(nearest_df.select("city", "station"), expected)

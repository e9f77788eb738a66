"""Test jobs against hand-calculated results on small input tables. All data is synthetic."""

from datetime import date, datetime, timedelta

import pyarrow.compute as pc
import pytest

from rainlane.catalog import discover_jobs
from tests.job_runs import JobRuns
from tests.odd_tables import NAN, page, write_tables
from tests.support import assert_same_rows

ALDER = ("Alder", "AA")
NAMESAKE = ("Alder", "BB")
BIRCH = ("Birch", "BB")
CEDAR = ("Cedar", "AA")
YEAR_END = date(2016, 12, 31)
JUNE = date(2021, 6, 1)


def january(day: int) -> date:
    """Return the date for a day number, where day 1 is Friday, 1 January 2016."""
    return date(2016, 1, 1) + timedelta(day - 1)


def july(day: int) -> date:
    return date(2014, 7, day)


def make_accident_row(
    accident_id, start, city_state, severity, junction=None, end=None, latitude=90.0
):
    received_at = datetime(2022, 1, 1)
    return (
        accident_id,
        "feed",
        severity,
        start,
        end,
        latitude,
        0.0,
        None,
        None,
        None,
        *city_state,
        junction,
        None,
        None,
        received_at,
    )


def line(
    station,
    line_number,
    day,
    mean_temperature=None,
    temperatures=(None,) * 6,
    rain=None,
    snow=None,
):
    """Build a ``station_weather`` row. ``temperatures`` holds the actual, average and record min/max values."""
    return (
        station,
        line_number,
        None,
        day,
        mean_temperature,
        *temperatures,
        "1950",
        "1990",
        rain,
        0.1,
        2.0,
        snow,
    )


TABLES = {
    "stations": [("A1", *ALDER), ("B1", *BIRCH)],
    "holidays": [
        (1, "2016-1-1", "One"),
        (2, "2016-01-01", "Again"),
        (3, "2016-1-2", "Two"),
        (4, "2017-1-1", "One"),
    ],
    "demographics": [
        (*ALDER, 100),
        (*ALDER, 500),
        (*NAMESAKE, 100),
        (*BIRCH, 0),
        (*CEDAR, 50),
    ],
    "accidents": [
        *[make_accident_row("R1", "2016-01-01 08:00:00", ALDER, 2, junction=True)] * 2,
        make_accident_row(None, "2016-01-01 09:00:00", ALDER, 4, junction=True),
        make_accident_row("R2", "2016-01-02 09:30:00", ALDER, 1, junction=False),
        make_accident_row(
            "R3",
            "2016-01-03 23:59:59",
            ALDER,
            3,
            junction=True,
            end="2016-01-03T01:00:00",
        ),
        make_accident_row("R4", "2016-1-8", ALDER, 1),
        make_accident_row("R5", "2016-12-31 12:00:00", NAMESAKE, 2),
        make_accident_row("R6", "2021-06-01 07:00:00", BIRCH, 3, latitude=NAN),
        make_accident_row("R7", "2016-02-30 07:00:00", BIRCH, 3),
        make_accident_row("R8", "2015-12-31 23:00:00", BIRCH, 2),
        make_accident_row("R9", "2016-03-13 02:30:00", CEDAR, None, end="soon"),
    ],
    "station_weather": [
        line("A1", 2, "2016-01-01", 99, rain=0.0),
        line("A1", 1, "2016-1-1", 30, rain=0.5, snow=1.0),
        line("A1", 3, "2016-1-2", 31, rain=0.0),
        line("A1", 4, "2016-1-3", 32, rain=NAN),
        line("A1", 5, "2016-1-8", rain=0.1),
        line("B1", 1, "2014-7-2", temperatures=(50, 95, 55, 80, 50, 95), rain=2.0),
        line("B1", 2, "2014-7-1", temperatures=(60, 99, None, 80, None, 95)),
        line("B1", 3, "2014-07-02", temperatures=(60, 70, 55, 80, 50, 95)),
        line("B1", 4, "2015-7-1", temperatures=(40, 70, 55, 80, 50, 95)),
    ],
    "station_pages": [
        (1, "A1/2014-7-1.html", None, page()),
        (3, "A1/2014-7-2.html", None, "Busy"),
        (2, "A1/2014-7-2.html", None, page()),
    ],
    "risk_forecasts": [
        (1, "m", *ALDER, january(1), None, 0.8, 2.5),
        (2, "m", *ALDER, january(2), None, 0.3, NAN),
        (3, "m", *BIRCH, JUNE, None, 0.32, -1.0),
        (4, "m", *ALDER, january(4), None, 0.9, 1.0),
        (5, "m", *ALDER, january(1), None, NAN, 2.0),
    ],
}

# Expected rows per job. ``RESULT_FILTERS`` limits large results to the rows that exercise a rule.
EXPECTED = {
    "accident_time_parts": [
        (
            "R3",
            datetime(2016, 1, 3, 23, 59, 59),
            datetime(2016, 1, 3, 1),
            2016,
            1,
            3,
            23,
            6,
        ),
        ("R4", datetime(2016, 1, 8), None, 2016, 1, 8, 0, 4),
        ("R9", datetime(2016, 3, 13, 2, 30), None, 2016, 3, 13, 2, 6),
    ],
    "top_city_accidents": [
        *[("R1", datetime(2016, 1, 1, 8), *ALDER, 2, 1, 6)] * 2,
        ("R5", datetime(2016, 12, 31, 12), *NAMESAKE, 2, 2, 1),
        ("R8", datetime(2015, 12, 31, 23), *BIRCH, 2, 3, 1),
    ],
    "accident_scope_funnel": [
        *[
            (outcome, 1, 1 / 11)
            for outcome in (
                "bad_time",
                "missing_field",
                "outside_years",
                "kept_unpaired",
            )
        ],
        *[(outcome, 0, 0.0) for outcome in ("other_city", "other_state")],
        ("kept", 7, 7 / 11),
    ],
    "rush_hour_profile": [
        ("AA", "holiday", 8, 2, 0, 0.5, True),
        ("AA", "holiday", 9, 2, 1, 0.5, False),
        ("AA", "weekend", 23, 1, 1, 1.0, True),
        ("AA", "weekday", 0, 1, 0, 1.0, True),
        ("BB", "weekend", 12, 1, 0, 1.0, True),
        ("BB", "weekday", 23, 1, 0, 1.0, True),
    ],
    "city_rate_ranking": [
        (*CEDAR, 2016, 1, 50, 2000.0, 1),
        (*ALDER, 2016, 5, 500, 1000.0, 2),
        (*NAMESAKE, 2016, 1, 100, 1000.0, 2),
        *[(*BIRCH, year, 1, None, None, None) for year in (2015, 2021)],
    ],
    "road_feature_severity": [
        ("junction", True, "wet", 3, 8 / 3, 1 / 3),
        ("junction", False, "dry", 1, 1.0, 0.0),
        ("junction", True, "unknown", 1, 3.0, 1.0),
    ],
    "holiday_adjacency": [
        (*ALDER, january(1), 2, 1, 1, 0),
        (*ALDER, january(2), 1, 1, 0, 1),
        (*ALDER, january(3), 1, 0, 0, 1),
        (*ALDER, january(8), 1, 0, 0, 0),
        (*NAMESAKE, YEAR_END, 1, 0, 1, 0),
        (*BIRCH, JUNE, 1, 0, 0, 0),
    ],
    "holiday_effects": [
        ("One", 0, 1, 2, 1.0, 2.0, 8 / 3),
        ("Two", -1, 1, 2, 1.0, 2.0, 8 / 3),
    ],
    "dense_daily_history": [
        (*ALDER, january(1), 2, None, 2.0, None),
        (*ALDER, january(2), 1, 2, 3 / 2, 2.0),
        (*ALDER, january(3), 1, 1, 4 / 3, 3 / 2),
        (*ALDER, january(4), 0, 1, 4 / 4, 4 / 3),
        *[(*ALDER, january(day), 0, 0, 4 / day, 4 / (day - 1)) for day in (5, 6, 7)],
        (*ALDER, january(8), 1, 0, 3 / 7, 4 / 7),
        (*NAMESAKE, YEAR_END, 1, None, 1.0, None),
        (*BIRCH, JUNE, 1, None, 1.0, None),
    ],
    "weather_coverage_audit": [
        (*ALDER, 2016, 4, 4, 1, 1, 1.0),
        (*NAMESAKE, 2016, 1, 0, 0, 1, 0.0),
        (*BIRCH, 2021, 1, 0, 0, 1, 0.0),
    ],
    "weather_year_chart": [
        ("B1", 2, july(1), 0, None, None, None, None, 60, 39, True, False, "July"),
        ("B1", 1, july(2), 1, 50, 45, 55, 25, 50, 45, True, True, None),
        ("B1", 3, july(2), 2, 50, 45, 55, 25, 60, 10, False, False, None),
    ],
    "weather_refetch_list": [
        ("A1", july(2), "A1/2014-7-2.html", "rejected_page"),
        ("A1", july(3), "A1/2014-7-3.html", "absent"),
        ("B1", july(1), "B1/2014-7-1.html", "invalid_row"),
        ("B1", july(3), "B1/2014-7-3.html", "absent"),
    ],
    "record_days": [
        ("B1", 1, july(2), "high", 95, 0),
        ("B1", 1, july(2), "low", 50, 0),
        ("B1", 2, july(1), "high", 99, 4),
        ("B1", 4, date(2015, 7, 1), "low", 40, 10),
    ],
    "record_days_by_year": [
        ("A1", 2016, 4, 0, 0),
        ("B1", 2014, 2, 2, 1),
        ("B1", 2015, 1, 0, 1),
    ],
    "panel_missingness": [
        ("precipitation", "double", 6, 3, 0.5, 1),
        ("temperature", "double", 6, 3, 0.5, 2),
        ("accident_count_lag1", "double", 6, 4, 1 / 3, 3),
        ("accident_count", "bigint", 6, 6, 0.0, 4),
    ],
    "panel_text_profile": [
        ("city", 6, 2, "Alder", 5),
        ("state", 6, 2, "AA", 4),
        ("season", 6, 2, "Winter", 5),
    ],
    "city_summary": [
        (*ALDER, 5, 5 / 4, 23 / 12, 1),
        (*NAMESAKE, 1, 1.0, 2.0, 2),
        (*BIRCH, 1, 1.0, 3.0, 3),
    ],
    "mean_by_month": [(1, 4, 5 / 4), (6, 1, 1.0), (12, 1, 1.0)],
    "mean_by_season": [("Winter", 1, 5, 6 / 5), ("Summer", 3, 1, 1.0)],
    "weekend_holiday_stats": [
        ("is_weekend", 0, 3, 4 / 3, 1.0),
        ("is_weekend", 1, 3, 1.0, 1.0),
        ("is_holiday", 0, 4, 1.0, 1.0),
        ("is_holiday", 1, 2, 1.5, 1.5),
    ],
    "period_trend": [
        ("month", january(1), 5, 4),
        ("month", date(2016, 12, 1), 1, 1),
        ("month", JUNE, 1, 1),
        ("year", january(1), 6, 5),
        ("year", date(2021, 1, 1), 1, 1),
    ],
    "day_type_stats": [
        ("holiday", 2, 1.5, 1.5, 11 / 6),
        ("weekend", 2, 1.0, 1.0, 2.5),
        ("weekday", 2, 1.0, 1.0, 2.0),
    ],
    "weather_segment_stats": [
        ("Winter", "snowy", 1, 2.0, 8 / 3, 1.0),
        ("Winter", "rainy", 1, 1.0, 1.0, 0.0),
        ("Winter", "clear", 1, 1.0, 1.0, 0.0),
        ("Winter", "unknown", 2, 1.0, 2.5, 0.5),
        ("Summer", "unknown", 1, 1.0, 3.0, 1.0),
    ],
    "split_summary": [
        ("train", january(1), january(8), 4, 0.5, 0.5, 1.0, 1.0),
        ("test", YEAR_END, JUNE, 2, 0.5, 0.5, None, None),
    ],
    "yearly_class_balance": [
        (2016, 0, 3, 0.6, 5 / 6),
        (2016, 1, 2, 0.4, 5 / 4),
        (2021, 1, 1, 1.0, 1.0),
    ],
    "forecast_outcomes": [
        (1, "m", *ALDER, january(1), 1, 0.8, 2, 2.5, -0.5),
        (2, "m", *ALDER, january(2), 0, 0.3, 1, None, None),
        (3, "m", *BIRCH, JUNE, 1, 0.32, 1, -1.0, 2.0),
        (5, "m", *ALDER, january(1), 1, None, 2, 2.0, 0.0),
    ],
    "forecast_threshold_holdout": [("m", 2021, 2016, 0.35, 0.0, 1.0)],
    "stream_weekly_windows": [
        (*ALDER, january(day), *counts)
        for day, counts in enumerate(
            [(2, 0), (3, 0), *[(4, 1)] * 5, (3, 1), (2, 1), *[(1, 0)] * 5], -5
        )
    ],
    "rate_weather_profile": [
        (
            "accidents_per_100k",
            5,
            400.0,
            120_000**0.5,
            200.0,
            200.0,
            200.0,
            400.0,
            1000.0,
        ),
        ("snow", 1, 1.0, None, *[1.0] * 5),
        *[(name, 0, *[None] * 7) for name in ("wind_speed", "visibility")],
    ],
    "calendar_census_correlations": [
        ("accident_count", "is_holiday", 6, 0.4**0.5),
        ("accident_count", "population", 5, 0.25),
        ("accident_count", "density", 0, None),
    ],
}
RESULT_FILTERS = {
    "accident_time_parts": pc.field("accident_id").isin(["R3", "R4", "R7", "R9"]),
    "top_city_accidents": (pc.field("severity") == 2) | (pc.field("city") == "Birch"),
    "weather_refetch_list": pc.field("date") <= july(3),
    "panel_missingness": pc.field("missing_rank") <= 4,
    "stream_weekly_windows": pc.field("state") == "AA",
    "calendar_census_correlations": (pc.field("column_x") == "accident_count")
    & pc.field("column_y").isin(["is_holiday", "population", "density"]),
}
JOBS = discover_jobs()


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    tables_dir = write_tables(tmp_path_factory.mktemp("worked"), **TABLES)
    with JobRuns(
        spark,
        tables_dir,
        tmp_path_factory.mktemp("outputs"),
        [JOBS[name] for name in EXPECTED],
    ) as job_runs:
        yield job_runs


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_expected_rows(runs, name):
    result = runs.result(JOBS[name]).filter(RESULT_FILTERS.get(name, pc.scalar(True)))
    columns = [
        result[column].to_pylist() for column in result.column_names if column != "url"
    ]
    assert_same_rows(zip(*columns), EXPECTED[name])

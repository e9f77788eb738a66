"""Build the city-day panel, the base table for all profiling, hypothesis tests and models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rainlane.operators.calendar import with_calendar_features, with_holiday_flag
from rainlane.operators.demographics import with_demographics
from rainlane.operators.history import (
    with_history_features,
    with_history_features_for_duplicates,
)
from rainlane.operators.weather import (
    deduplicate_daily_weather,
    join_all_readings,
    with_weather,
    with_weather_flags,
)

PANEL_SCHEMA = """
    city string, state string, date date, accident_count bigint, average_severity double, max_severity int,
    high_severity_flag int, temperature double, precipitation double, is_holiday int,
    year int, month int, day_of_week int, is_weekend int, season string, is_rainy int,
    accident_count_lag1 double, accident_count_7d_ma double"""


def build_panel(
    city_days: DataFrame,
    readings: DataFrame | None = None,
    calendar: DataFrame | None = None,
    demographics: DataFrame | None = None,
    every_reading: bool = False,
    city_keys: Sequence[str] = ("city",),
) -> DataFrame:
    """Enrich city-day counts with weather, holiday, calendar, census and history columns.

    An omitted source adds no columns. A city-day is duplicated for each matching census row and, with
    ``every_reading``, for each weather reading. History features are then computed over the duplicated
    rows, using the joined columns as tiebreakers. ``city_keys`` sets the census join keys and the history
    partition keys: either the city name alone, or the name and state.
    """
    panel, tiebreakers = city_days, []
    if readings is not None and every_reading:
        panel = join_all_readings(city_days, readings)
        tiebreakers += _added_columns(panel, city_days)
    elif readings is not None:
        panel = with_weather(city_days, deduplicate_daily_weather(readings))
    panel = with_day_features(panel, calendar)
    if demographics is not None:
        base_panel = panel
        panel = with_demographics(panel, demographics, city_keys)
        tiebreakers += _added_columns(panel, base_panel)
    return (
        with_history_features_for_duplicates(panel, tiebreakers, city_keys)
        if tiebreakers
        else with_history_features(panel, city_keys)
    )


def with_day_features(df: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Add the features derived from each row's date and weather readings."""
    flagged = df if calendar is None else with_holiday_flag(df, calendar)
    return with_weather_flags(with_calendar_features(flagged))


def _added_columns(after: DataFrame, before: DataFrame) -> list[str]:
    return [name for name in after.columns if name not in before.columns]

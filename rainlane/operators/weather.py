"""Transform raw station observations into daily weather per city."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainlane.functions.times import parse_date
from rainlane.functions.values import finite_or_null, flag
from rainlane.operators.city_days import CITY_KEYS, CITY_DAY_KEYS
from rainlane.operators.frames import available_columns, evaluate_once
from rainlane.operators.joins import skew_left_join, suffix_conflicting_columns

STATION_DAY_KEYS = ("station", "date")

# Readings used by every job, keyed by their column names in the station files.
MAIN_READINGS = {
    "actual_mean_temp": "temperature",
    "actual_precipitation": "precipitation",
}
OPTIONAL_READINGS = ("snow", "visibility", "wind_speed")

# Visibility below this threshold is flagged as low.
LOW_VISIBILITY_MILES = 5.0
# Visibility threshold for fog in weather reports: 5/8 of a mile, or one kilometre.
FOG_MILES = 0.625


def parse_observation_dates(observations_df: DataFrame) -> DataFrame:
    """Parse ``obs_date`` into ``date`` and drop rows without a valid date."""
    return evaluate_once(observations_df, date=parse_date("obs_date")).filter(
        "date IS NOT NULL"
    )


def station_readings(
    observations_df: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Select temperature, precipitation and ``extra_cols`` for rows with a valid date, skipping absent columns."""
    source_cols = available_columns(observations_df, [*MAIN_READINGS, *extra_cols])
    reading_exprs = [
        finite_or_null(F.col(name)).alias(MAIN_READINGS.get(name, name))
        for name in source_cols
    ]
    return parse_observation_dates(observations_df).select(
        "station", "line_no", "date", *reading_exprs
    )


def city_readings(
    observations_df: DataFrame, stations: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Add city and state to :func:`station_readings`. Unmatched stations get their ID as city and a null state."""
    readings_df = station_readings(observations_df, extra_cols)
    joined_df = readings_df.join(
        stations.select("station", *CITY_KEYS), "station", "left"
    )
    return joined_df.selectExpr(
        "station",
        "line_no",
        "coalesce(city, station) AS city",
        "state",
        *readings_df.columns[2:],
    )


def deduplicate_daily_weather(
    readings_df: DataFrame,
    keys: Sequence[str] = CITY_DAY_KEYS,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Keep the first reading per key, ordered by ``station`` then ``line_no``. ``also`` adds aggregates."""
    measure_cols = [
        name
        for name in readings_df.columns
        if name not in ("station", "line_no", *CITY_DAY_KEYS)
    ]
    first_reading = F.min(F.struct("station", "line_no", *measure_cols))
    return readings_df.groupBy(*keys).agg(
        *[first_reading[name].alias(name) for name in measure_cols], *also
    )


def with_weather(
    city_days_df: DataFrame,
    weather_df: DataFrame,
    join_keys: Sequence[str] = CITY_DAY_KEYS,
) -> DataFrame:
    """Left join :func:`deduplicate_daily_weather` output. Conflicting weather columns get a ``_weather`` suffix."""
    renamed_df = suffix_conflicting_columns(
        weather_df, city_days_df, join_keys, "_weather"
    )
    return city_days_df.join(renamed_df, list(join_keys), "left").select(
        *city_days_df.columns, *renamed_df.drop(*join_keys).columns
    )


def join_all_readings(city_days_df: DataFrame, readings_df: DataFrame) -> DataFrame:
    """Left join city-days to :func:`city_readings`, one row per match. Unmatched city-days get null readings."""
    renamed_df = suffix_conflicting_columns(
        readings_df.drop("station", "line_no"), city_days_df, CITY_DAY_KEYS, "_weather"
    )
    return skew_left_join(city_days_df, renamed_df, CITY_DAY_KEYS)


def with_weather_flags(
    df: DataFrame, fog_miles: float = FOG_MILES, keep_unknown: bool = False
) -> DataFrame:
    """Add ``is_rainy``, ``is_snowy``, ``low_visibility`` and ``is_foggy`` where the source column exists.

    A null reading yields 0, or null if ``keep_unknown`` is set.
    """
    if not 0 < fog_miles <= LOW_VISIBILITY_MILES:
        raise ValueError(
            f"The fog threshold must be above 0 and at most {LOW_VISIBILITY_MILES} miles"
        )
    conditions = {}
    if "precipitation" in df.columns:
        conditions["is_rainy"] = F.col("precipitation") > 0
    if "snow" in df.columns:
        conditions["is_snowy"] = F.col("snow") > 0
    if "visibility" in df.columns:
        conditions["low_visibility"] = F.col("visibility") < LOW_VISIBILITY_MILES
        conditions["is_foggy"] = F.col("visibility") < fog_miles
    return df.withColumns(
        {
            name: condition.cast("int") if keep_unknown else flag(condition)
            for name, condition in conditions.items()
        }
    )


def audit_weather_coverage(
    city_days_df: DataFrame, readings_df: DataFrame
) -> DataFrame:
    """Count accident days with matched weather, duplicate readings or missing precipitation per city and year."""
    joined_df = with_weather(
        city_days_df,
        deduplicate_daily_weather(readings_df, also=[F.count("*").alias("readings")]),
    )
    return joined_df.groupBy(*CITY_KEYS, F.year("date").alias("year")).agg(
        F.count("*").alias("panel_days"),
        F.count("readings").alias("matched_days"),
        F.count_if(F.col("readings") > 1).alias("repeated_days"),
        F.count_if(F.col("precipitation").isNull()).alias("unknown_rain_days"),
        (F.count("readings") / F.count("*")).alias("coverage"),
    )

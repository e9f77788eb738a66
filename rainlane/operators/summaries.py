"""Accident statistics by location, period, day type and weather."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainlane.functions.times import SEASONS, day_type
from rainlane.functions.values import HIGH_SEVERITY_THRESHOLD
from rainlane.operators.accidents import filter_station_cities
from rainlane.operators.calendar import (
    expand_holiday_offsets,
    with_holiday_adjacency,
    with_holiday_flag,
)
from rainlane.operators.city_days import CITY_KEYS, CITY_DAY_KEYS
from rainlane.operators.frames import stack
from rainlane.operators.quantiles import (
    weighted_mean,
    quantile,
    cumulative_value_counts,
)
from rainlane.operators.ranking import with_row_number
from rainlane.operators.weather import deduplicate_daily_weather, with_weather

ROAD_FEATURES = ("junction", "traffic_signal", "crossing")


def city_summary(panel: DataFrame) -> DataFrame:
    """Compute each city's total accidents, mean daily count and severity, and rank by total."""
    city_stats_df = panel.groupBy(*CITY_KEYS).agg(
        F.sum("accident_count").alias("total_accidents"),
        F.avg("accident_count").alias("mean_daily_accidents"),
        F.avg("average_severity").alias("mean_severity"),
    )
    ranked_df = with_row_number(
        city_stats_df, "city_rank", [F.desc("total_accidents"), *CITY_KEYS]
    )
    return ranked_df.withColumn("city_rank", F.col("city_rank").cast("int"))


def mean_by_month(panel: DataFrame) -> DataFrame:
    """Compute the mean daily accident count per calendar month across all years."""
    return panel.groupBy("month").agg(*_size_and_mean_count())


def mean_by_season(panel: DataFrame) -> DataFrame:
    """Compute the mean daily accident count per season, with ``season_order`` for sorting."""
    season_order = (
        F.array_position(F.lit(list(SEASONS)), F.col("season"))
        .cast("int")
        .alias("season_order")
    )
    return panel.groupBy("season", season_order).agg(*_size_and_mean_count())


def period_trend(
    panel: DataFrame, grains: Sequence[str] = ("month", "year")
) -> DataFrame:
    """Sum accidents per period. Supported grains are ``week``, ``month``, ``quarter`` and ``year``."""
    periods = [
        {"grain": F.lit(grain), "period_start": F.trunc("date", grain)}
        for grain in grains
    ]
    return (
        stack(panel, periods, keep=["accident_count"])
        .groupBy("grain", "period_start")
        .agg(
            F.sum("accident_count").alias("total_accidents"),
            F.count("*").alias("city_days"),
        )
    )


def segment_stats(
    panel: DataFrame, by: Sequence[str], means: Mapping[str, str] | None = None
) -> DataFrame:
    """Compute each segment's size and its mean and exact median accident count.

    ``means`` maps output names to additional columns to average.
    """
    means = means or {}
    partial_aggs = [
        F.expr(f"struct(sum({column}) AS sum, count({column}) AS n) AS {name}")
        for name, column in means.items()
    ]
    return (
        cumulative_value_counts(panel, "accident_count", by, also=partial_aggs)
        .groupBy(*by)
        .agg(
            F.sum("copies").alias("city_days"),
            weighted_mean().alias("mean_count"),
            quantile(0.5).alias("median_count"),
            *[
                F.expr(f"try_divide(sum({name}.sum), sum({name}.n)) AS {name}")
                for name in means
            ],
        )
    )


def flag_stats(panel: DataFrame, flag_cols: Sequence[str]) -> DataFrame:
    """Compute :func:`segment_stats` per flag value, treating each flag column independently."""
    return segment_stats(
        panel.unpivot("accident_count", list(flag_cols), "segment", "flag"),
        ["segment", "flag"],
    )


def with_day_type(df: DataFrame) -> DataFrame:
    """Add ``day_type``, derived from the ``date`` and ``is_holiday`` columns."""
    return df.withColumn("day_type", day_type(F.col("date"), F.col("is_holiday")))


def day_type_stats(panel: DataFrame) -> DataFrame:
    """Summarize accident counts and severity for weekdays, weekends and holidays."""
    return segment_stats(
        with_day_type(panel), ["day_type"], means={"mean_severity": "average_severity"}
    )


def weather_segment_stats(panel: DataFrame) -> DataFrame:
    """Summarize accident counts and severity by season and weather (snowy, rainy, clear or unknown)."""
    condition = F.expr(
        """CASE WHEN is_snowy = 1 THEN 'snowy' WHEN is_rainy = 1 THEN 'rainy'
                WHEN precipitation IS NULL THEN 'unknown' ELSE 'clear' END AS condition"""
    )
    return panel.groupBy("season", condition).agg(
        *_size_and_mean_count(),
        F.avg("average_severity").alias("mean_severity"),
        F.avg("high_severity_flag").alias("high_severity_share"),
    )


def rush_hour_profile(accidents_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Compute the hourly distribution of dated accidents per state and day type, and flag the peak hour."""
    hourly_df = (
        with_day_type(with_holiday_flag(accidents_df, calendar_df))
        .groupBy("state", "day_type", F.hour("start_time").alias("hour"))
        .agg(
            F.count("*").alias("accident_rows"),
            F.count_if(F.col("severity") >= HIGH_SEVERITY_THRESHOLD).alias(
                "severe_rows"
            ),
        )
    )
    day_type_window = Window.partitionBy("state", "day_type")
    return hourly_df.withColumns(
        {
            "hour_share": F.col("accident_rows")
            / F.sum("accident_rows").over(day_type_window),
            "is_peak": F.row_number().over(
                day_type_window.orderBy(F.desc("accident_rows"), "hour")
            )
            == 1,
        }
    )


def holiday_effects(city_days_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Compare accidents on and around each named holiday with a baseline.

    The baseline is the mean count for the same city and weekday, excluding holidays and adjacent days.
    """
    regular_day_count = F.expr(
        "if(is_holiday + pre_holiday + post_holiday = 0, accident_count, NULL)"
    )
    baseline = F.avg(regular_day_count).over(
        Window.partitionBy(*CITY_KEYS, F.weekday("date"))
    )
    baseline_df = (
        with_holiday_adjacency(city_days_df, calendar_df)
        .withColumn("baseline", baseline)
        .filter("baseline IS NOT NULL")
    )
    return (
        baseline_df.join(
            expand_holiday_offsets(calendar_df).filter("holiday IS NOT NULL"), "date"
        )
        .groupBy("holiday", "day_offset")
        .agg(
            F.count("*").alias("city_days"),
            F.sum("accident_count").alias("actual_accidents"),
            F.sum("baseline").alias("expected_accidents"),
            F.try_divide(F.sum("accident_count"), F.sum("baseline")).alias("ratio"),
            F.avg("average_severity").alias("mean_severity"),
        )
    )


def road_feature_severity(
    accidents_df: DataFrame, stations: DataFrame, readings_df: DataFrame
) -> DataFrame:
    """Summarize the severity of dated accidents in station cities by road feature presence and weather."""
    metric_cols = ["rows", "severity_sum", "severe_rows"]
    daily_totals_df = accidents_df.groupBy(*CITY_DAY_KEYS, *ROAD_FEATURES).agg(
        F.count("*").alias("rows"),
        F.sum("severity").alias("severity_sum"),
        F.count_if(F.col("severity") >= HIGH_SEVERITY_THRESHOLD).alias("severe_rows"),
    )
    weather = F.expr(
        "CASE WHEN precipitation > 0 THEN 'wet' WHEN precipitation IS NULL THEN 'unknown' ELSE 'dry' END"
    )
    return (
        with_weather(
            filter_station_cities(daily_totals_df, stations),
            deduplicate_daily_weather(readings_df),
        )
        .withColumn("weather", weather)
        .unpivot(
            ["weather", *metric_cols], list(ROAD_FEATURES), "feature", "is_present"
        )
        .filter("is_present IS NOT NULL")
        .groupBy("feature", "is_present", "weather")
        .agg(
            F.sum("rows").alias("accident_rows"),
            (F.sum("severity_sum") / F.sum("rows")).alias("mean_severity"),
            (F.sum("severe_rows") / F.sum("rows")).alias("severe_share"),
        )
    )


def _size_and_mean_count() -> list[Column]:
    return [
        F.count("*").alias("city_days"),
        F.avg("accident_count").alias("mean_count"),
    ]

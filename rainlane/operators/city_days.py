"""Aggregate accidents to one row per city and day.

Partial aggregation runs before the shuffle, so even a high-volume city shuffles at most one row per day per task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainlane.functions.values import HIGH_SEVERITY_THRESHOLD, flag
from rainlane.operators.accidents import (
    ANALYSIS_YEARS,
    filter_station_cities,
    filter_complete_accidents,
)

CITY_KEYS = ("city", "state")
CITY_DAY_KEYS = ("city", "state", "date")

TOTALS_SCHEMA = """
    city string, state string, date date,
    accident_count bigint, severity_sum bigint, severity_count bigint, max_severity int"""


def aggregate_city_day_totals(accidents: DataFrame) -> DataFrame:
    """Aggregate parsed accidents per city-day. Use :func:`merge_totals` to combine totals from different batches.

    Only accidents with a non-null ID are counted, or with a non-null severity if the export has no ID column.
    """
    count_col = "accident_id" if "accident_id" in accidents.columns else "severity"
    return accidents.groupBy(*CITY_DAY_KEYS).agg(
        F.count(count_col).alias("accident_count"),
        F.sum("severity").alias("severity_sum"),
        F.count("severity").alias("severity_count"),
        F.max("severity").alias("max_severity"),
    )


def merge_totals(totals: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge :func:`aggregate_city_day_totals` rows for the same city-day, also computing any ``extra_aggs``."""
    sums = [
        F.sum(name).alias(name)
        for name in ("accident_count", "severity_sum", "severity_count")
    ]
    return totals.groupBy(*CITY_DAY_KEYS).agg(
        *sums, F.max("max_severity").alias("max_severity"), *extra_aggs
    )


def with_severity_measures(
    totals: DataFrame, severity_threshold: int = HIGH_SEVERITY_THRESHOLD
) -> DataFrame:
    """Add ``average_severity`` and ``high_severity_flag`` to the daily totals."""
    return totals.withColumns(
        {
            "average_severity": F.try_divide("severity_sum", "severity_count"),
            "high_severity_flag": flag(F.col("max_severity") >= severity_threshold),
        }
    )


def finalize_totals(
    totals: DataFrame, severity_threshold: int = HIGH_SEVERITY_THRESHOLD
) -> DataFrame:
    """Convert city-day totals to the published output schema."""
    measures = (
        "accident_count",
        "average_severity",
        "max_severity",
        "high_severity_flag",
    )
    return with_severity_measures(totals, severity_threshold).select(
        *CITY_DAY_KEYS, *measures
    )


def city_day_counts(
    accidents: DataFrame, severity_threshold: int = HIGH_SEVERITY_THRESHOLD
) -> DataFrame:
    """Return the count, mean and max severity, and high-severity flag of parsed accidents per city-day."""
    return finalize_totals(aggregate_city_day_totals(accidents), severity_threshold)


def aggregate_station_city_days(
    accidents: DataFrame,
    stations: DataFrame,
    years: tuple[int, int] = ANALYSIS_YEARS,
    paired: bool = False,
) -> DataFrame:
    """Compute :func:`city_day_counts` for the raw accidents that pass the ``clean_accidents`` filters."""
    totals = aggregate_city_day_totals(filter_complete_accidents(accidents, years))
    return finalize_totals(filter_station_cities(totals, stations, paired))

"""Parse, validate and filter the raw accident export."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainlane.functions.geo import is_valid_coordinate
from rainlane.functions.times import (
    in_years,
    is_valid_timestamp,
    may_be_in_years,
    parse_date,
    parse_timestamp,
)
from rainlane.functions.values import list_violated_rules
from rainlane.operators.frames import evaluate_once, stack
from rainlane.operators.joins import join_lookup
from rainlane.operators.ranking import top_n_rows

# The first and the last year of the analysis.
ANALYSIS_YEARS = (2016, 2021)

CLEAN_SCHEMA = "accident_id string, start_time timestamp_ntz, city string, state string, severity int, date date"
CLEAN_COLUMNS = ("accident_id", "start_time", "city", "state", "severity", "date")

FUNNEL_OUTCOMES = (
    "bad_time",
    "missing_field",
    "outside_years",
    "other_city",
    "other_state",
    "kept_unpaired",
    "kept",
)

_IS_COMPLETE = "city IS NOT NULL AND state IS NOT NULL AND severity IS NOT NULL"


def parse_accident_dates(accidents: DataFrame) -> DataFrame:
    """Parse ``start_time``, add its ``date`` and drop rows with an invalid start time."""
    parsed = evaluate_once(accidents, date=parse_date("start_time")).filter(
        "date IS NOT NULL"
    )
    return parsed.withColumn(
        "start_time", F.expr("try_cast(start_time AS timestamp_ntz)")
    )


def filter_accidents_with_location(accidents: DataFrame) -> DataFrame:
    """Return accidents with a non-null city and state, with dates parsed."""
    return parse_accident_dates(
        accidents.filter("city IS NOT NULL AND state IS NOT NULL")
    )


def filter_complete_accidents(
    accidents: DataFrame, years: tuple[int, int] = ANALYSIS_YEARS
) -> DataFrame:
    """Return accidents in the year range with a non-null city, state and severity, with dates parsed."""
    candidates = accidents.filter(
        F.expr(_IS_COMPLETE) & may_be_in_years(F.expr("string(start_time)"), *years)
    )
    return parse_accident_dates(candidates).filter(in_years(F.col("date"), *years))


def filter_station_cities(
    df: DataFrame, stations: DataFrame, paired: bool = False
) -> DataFrame:
    """Keep rows whose city and state each appear in the station list.

    This also matches a city of the same name in another station's state; ``paired`` requires a single station
    to match both. Apply this after any aggregation: Spark pushes the join below the aggregation when
    the list is small enough to broadcast, and otherwise shuffles only the aggregated rows.
    """
    if paired:
        return df.join(stations, ["city", "state"], "left_semi")
    city_matches = df.join(stations, "city", "left_semi")
    return join_lookup(
        city_matches, stations.select("state").distinct(), ["state"], "left_semi"
    )


def clean_accidents(
    accidents: DataFrame,
    stations: DataFrame,
    years: tuple[int, int] = ANALYSIS_YEARS,
    paired: bool = False,
) -> DataFrame:
    """Return complete accidents in station cities. Duplicate rows and duplicate or null IDs are retained."""
    return filter_station_cities(
        filter_complete_accidents(accidents, years), stations, paired
    ).select(*CLEAN_COLUMNS)


def filter_accidents_by_years(
    accidents: DataFrame,
    stations: DataFrame,
    years: Sequence[int] = ANALYSIS_YEARS,
    paired: bool = False,
) -> DataFrame:
    """Return accidents in station cities whose raw ``start_time`` starts with one of ``years``, with dates parsed.

    Unlike :func:`clean_accidents`, this treats ``years`` as a list and keeps rows with a null severity.
    """
    year_filter = reduce(
        or_, [F.col("start_time").startswith(str(year)) for year in years]
    )
    return filter_station_cities(
        parse_accident_dates(accidents.filter(year_filter)), stations, paired
    ).select(*CLEAN_COLUMNS)


def extract_time_parts(accidents: DataFrame) -> DataFrame:
    """Return parsed timestamps and start time components for accidents with a valid start time. Monday is day 0."""
    return parse_accident_dates(accidents).select(
        "accident_id",
        "start_time",
        parse_timestamp("end_time").alias("end_time"),
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        F.hour("start_time").alias("hour"),
        F.weekday("date").alias("day_of_week"),
    )


def with_rejection_reasons(accidents: DataFrame) -> DataFrame:
    """Add ``reasons``: the validation rules a raw row violates, or an empty string for a valid row."""
    rules = {
        "start_time": ~is_valid_timestamp("start_time"),
        **_non_start_time_error_conditions(),
    }
    return evaluate_once(accidents, reasons=list_violated_rules(rules))


def filter_valid_accidents(accidents: DataFrame) -> DataFrame:
    """Return rows that pass every rule in :func:`with_rejection_reasons`, with dates parsed."""
    return parse_accident_dates(
        accidents.filter(~reduce(or_, _non_start_time_error_conditions().values()))
    )


def filter_top_cities(accidents: DataFrame, num_cities: int = 10) -> DataFrame:
    """Keep rows from the top ``num_cities`` cities by row count, adding ``city_rows`` and ``city_rank``."""
    city_counts = accidents.groupBy("city", "state").agg(
        F.count("*").alias("city_rows")
    )
    top_cities = top_n_rows(
        city_counts,
        num_cities,
        [-F.col("city_rows"), F.col("city"), F.col("state")],
        "city_rank",
    )
    # At most ``num_cities`` rows are broadcast.
    return accidents.join(F.broadcast(top_cities), ["city", "state"])


def count_filter_outcomes(
    accidents: DataFrame, stations: DataFrame, years: tuple[int, int] = ANALYSIS_YEARS
) -> DataFrame:
    """Count the raw rows removed by each filter of :func:`clean_accidents`, applied in order, and the rows retained."""
    rejection_reason = (
        F.when(F.col("date").isNull(), "bad_time")
        .when(~F.expr(_IS_COMPLETE), "missing_field")
        .when(~in_years(F.col("date"), *years), "outside_years")
    )
    parsed = evaluate_once(accidents, date=parse_date("start_time"))
    city_counts = parsed.groupBy(
        "city", "state", rejection_reason.alias("row_fault")
    ).count()
    for flag_col, join_keys in (
        ("known_pair", ["city", "state"]),
        ("known_city", ["city"]),
        ("known_state", ["state"]),
    ):
        city_counts = join_lookup(
            city_counts,
            stations.groupBy(*join_keys).agg(F.lit(True).alias(flag_col)),
            join_keys,
        )
    outcome = F.expr("""CASE WHEN row_fault IS NOT NULL THEN row_fault
                WHEN known_city IS NULL THEN 'other_city'
                WHEN known_state IS NULL THEN 'other_state'
                WHEN known_pair IS NULL THEN 'kept_unpaired'
                ELSE 'kept' END""")
    totals = city_counts.withColumn("outcome", outcome).selectExpr(
        "sum(count) AS all_rows",
        *[
            f"coalesce(sum(count) FILTER (WHERE outcome = '{name}'), 0) AS {name}"
            for name in FUNNEL_OUTCOMES
        ],
    )
    outcome_rows = [
        {
            "outcome": F.lit(name),
            "row_count": F.col(name),
            "share": F.try_divide(name, "all_rows"),
        }
        for name in FUNNEL_OUTCOMES
    ]
    return stack(totals, outcome_rows)


def _non_start_time_error_conditions() -> dict[str, Column]:
    return {
        "end_time": F.col("end_time").isNotNull() & ~is_valid_timestamp("end_time"),
        "severity": F.col("severity").isNull(),
        "location": F.col("city").isNull() | F.col("state").isNull(),
        "coordinates": ~is_valid_coordinate(F.col("start_lat"), F.col("start_lng")),
    }

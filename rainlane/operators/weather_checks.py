"""Validation rules for daily weather observations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainlane.functions.values import list_violated_rules, finite_or_null, parse_decimal

TEMPERATURE_RANGE_COLUMNS = (
    "actual_min_temp",
    "actual_max_temp",
    "average_min_temp",
    "average_max_temp",
    "record_min_temp",
    "record_max_temp",
)
TEMPERATURE_COLUMNS = ("actual_mean_temp", *TEMPERATURE_RANGE_COLUMNS)
RECORD_YEAR_COLUMNS = ("record_min_temp_year", "record_max_temp_year")
PRECIPITATION_COLUMNS = (
    "actual_precipitation",
    "average_precipitation",
    "record_precipitation",
)

# Value columns for a station-day, in station file order.
WEATHER_VALUE_COLUMNS = (
    *TEMPERATURE_COLUMNS,
    *RECORD_YEAR_COLUMNS,
    *PRECIPITATION_COLUMNS,
)


def weather_validation_errors() -> Column:
    """Return the rules violated by a row's ``WEATHER_VALUE_COLUMNS``, or an empty string if there are none.

    Comparisons against a missing value do not count as violations.
    """
    missing_conditions = [
        f"{name} IS NULL"
        for name in (*TEMPERATURE_RANGE_COLUMNS, *PRECIPITATION_COLUMNS)
    ]
    missing_conditions += [f"isnan({name})" for name in PRECIPITATION_COLUMNS]
    rules = {
        "missing_value": " OR ".join(missing_conditions),
        "unknown_year": " OR ".join(
            f"trim(string({name})) IN ('-1', '-1.0')" for name in RECORD_YEAR_COLUMNS
        ),
        "record_max": "record_max_temp < greatest(actual_max_temp, average_max_temp)",
        "record_min": "record_min_temp > least(actual_min_temp, average_min_temp)",
        "record_precipitation": (
            "record_precipitation < greatest(nanvl(actual_precipitation, NULL), nanvl(average_precipitation, NULL))"
        ),
    }
    return list_violated_rules({name: F.expr(rule) for name, rule in rules.items()})


def with_weather_validation(observations_df: DataFrame) -> DataFrame:
    """Add ``reasons``, listing the rules each row violates, and an ``is_valid`` flag."""
    return observations_df.withColumn(
        "reasons", weather_validation_errors()
    ).withColumn("is_valid", F.col("reasons") == "")


def select_numeric_weather(observations_df: DataFrame) -> DataFrame:
    """Select ``station`` and convert ``WEATHER_VALUE_COLUMNS`` to finite doubles or null for profiling."""
    numeric_exprs = [
        parse_decimal(F.trim(name)) if name in RECORD_YEAR_COLUMNS else F.col(name)
        for name in WEATHER_VALUE_COLUMNS
    ]
    return observations_df.select(
        "station",
        *[
            finite_or_null(expr).alias(name)
            for name, expr in zip(WEATHER_VALUE_COLUMNS, numeric_exprs)
        ],
    )

"""Holidays and calendar features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainlane.functions.times import is_weekend, parse_date, season
from rainlane.functions.values import flag
from rainlane.operators.frames import evaluate_once

# Maps the day offset from a holiday to its flag column.
ADJACENCY_FLAGS = {0: "is_holiday", -1: "pre_holiday", 1: "post_holiday"}


def build_holiday_calendar(
    holidays: DataFrame, date_column: str = "holiday_date"
) -> DataFrame:
    """Deduplicate a holiday list to one row per valid date: ``date``, ``is_holiday`` and ``holiday``.

    The row with the lowest ``line_no`` is kept. Without an ``is_holiday`` column, every row is treated as a holiday.
    """
    is_holiday = (
        F.col("is_holiday").cast("int")
        if "is_holiday" in holidays.columns
        else F.lit(1)
    )
    holiday_name = (
        F.col("holiday")
        if "holiday" in holidays.columns
        else F.lit(None).cast("string")
    )
    first_record = F.min_by(
        F.struct(is_holiday.alias("is_holiday"), holiday_name.alias("holiday")),
        "line_no",
    )
    parsed = evaluate_once(holidays, date=parse_date(date_column)).filter(
        "date IS NOT NULL"
    )
    return (
        parsed.groupBy("date")
        .agg(first_record.alias("first"))
        .select("date", "first.*")
    )


def with_holiday_flag(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``is_holiday``, defaulting to 0 for dates missing from the calendar."""
    return df.join(calendar.select("date", "is_holiday"), "date", "left").selectExpr(
        *df.columns, "coalesce(is_holiday, 0) AS is_holiday"
    )


def expand_holiday_offsets(calendar: DataFrame) -> DataFrame:
    """Explode each holiday into the day itself and the days before and after: ``holiday``, ``day_offset``, ``date``."""
    offsets = F.explode(F.lit(list(ADJACENCY_FLAGS))).alias("day_offset")
    exploded = calendar.filter("is_holiday = 1").select("holiday", "date", offsets)
    return exploded.withColumn("date", F.date_add("date", "day_offset"))


def with_holiday_adjacency(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the independent flags ``is_holiday``, ``pre_holiday`` and ``post_holiday``."""
    flags = [
        F.max(flag(F.col("day_offset") == offset)).alias(name)
        for offset, name in ADJACENCY_FLAGS.items()
    ]
    flags_df = expand_holiday_offsets(calendar).groupBy("date").agg(*flags)
    base_df = df.drop(*ADJACENCY_FLAGS.values())
    coalesced_flags = [
        f"coalesce({name}, 0) AS {name}" for name in ADJACENCY_FLAGS.values()
    ]
    return base_df.join(flags_df, "date", "left").selectExpr(
        *base_df.columns, *coalesced_flags
    )


def with_calendar_features(df: DataFrame) -> DataFrame:
    """Add ``year``, ``month``, ``day_of_week`` (Monday is 0), ``is_weekend`` and ``season`` from ``date``."""
    date_col = F.col("date")
    return df.withColumns(
        {
            "year": F.year(date_col),
            "month": F.month(date_col),
            "day_of_week": F.weekday(date_col),
            "is_weekend": flag(is_weekend(date_col)),
            "season": season(F.month(date_col)),
        }
    )

"""Temperature ranges and record-setting days."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainlane.functions.times import in_period
from rainlane.operators.frames import alias_columns
from rainlane.operators.ranking import with_row_number
from rainlane.operators.weather import parse_observation_dates
from rainlane.operators.weather_pages import DOWNLOAD_PERIOD

BANDS = ("record", "average", "actual")


def with_record_flags(observations_df: DataFrame) -> DataFrame:
    """Add ``is_record_high`` and ``is_record_low``. Ties count as records; missing values yield false."""
    return observations_df.selectExpr(
        "*",
        "(actual_max_temp >= record_max_temp) IS TRUE AS is_record_high",
        "(actual_min_temp <= record_min_temp) IS TRUE AS is_record_low",
    )


def build_year_chart_data(
    observations_df: DataFrame, period: tuple[date, date] = DOWNLOAD_PERIOD
) -> DataFrame:
    """Build each station's temperature chart data, with one row per observation in ``period``.

    Each row has its axis position, the base and height of three bars, two record flags, and a
    month label on the first day of each month.
    """
    bar_exprs = {}
    for band in BANDS:
        bar_exprs[f"{band}_base"] = F.col(f"{band}_min_temp")
        bar_exprs[f"{band}_height"] = F.try_subtract(
            f"{band}_max_temp", f"{band}_min_temp"
        )
    month_label = F.when(
        F.dayofmonth("date") == 1, F.date_format("date", "MMMM")
    ).alias("month_label")
    chart_df = with_record_flags(
        parse_observation_dates(observations_df).filter(
            in_period(F.col("date"), *period)
        )
    ).select(
        "station",
        "line_no",
        "date",
        *alias_columns(bar_exprs),
        "is_record_high",
        "is_record_low",
        month_label,
    )
    numbered_df = with_row_number(
        chart_df, "position", ["date", "line_no"], by=["station"]
    )
    return numbered_df.selectExpr(
        *chart_df.columns[:3], "int(position - 1) AS day_order", *chart_df.columns[3:]
    )


def record_days(observations_df: DataFrame) -> DataFrame:
    """Return one row for each record an observation ties or breaks, with ``kind``, ``temperature`` and ``margin``."""
    unpivot_expr = """stack(2,
        'high', is_record_high, actual_max_temp, try_subtract(actual_max_temp, record_max_temp),
        'low', is_record_low, actual_min_temp, try_subtract(record_min_temp, actual_min_temp)
    ) AS (kind, is_record, temperature, margin)"""
    record_days_df = parse_observation_dates(
        with_record_flags(observations_df).filter("is_record_high OR is_record_low")
    )
    return (
        record_days_df.selectExpr("station", "line_no", "date", unpivot_expr)
        .filter("is_record")
        .drop("is_record")
    )


def record_days_by_year(observations_df: DataFrame) -> DataFrame:
    """Count observed days and record-setting days per station and year. Duplicate dates count once."""
    station_days_df = (
        with_record_flags(parse_observation_dates(observations_df))
        .groupBy("station", "date")
        .agg(
            F.bool_or("is_record_high").alias("high"),
            F.bool_or("is_record_low").alias("low"),
        )
    )
    return station_days_df.groupBy("station", F.year("date").alias("year")).agg(
        F.count("*").alias("observed_days"),
        F.count_if("high").alias("record_high_days"),
        F.count_if("low").alias("record_low_days"),
    )

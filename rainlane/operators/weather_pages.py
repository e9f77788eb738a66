"""Build the download manifest for daily weather pages, parse saved pages and find pages to refetch."""

from datetime import date, timedelta
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainlane.functions.markup import (
    element_by_id,
    elements_by_tag,
    text_of,
    strip_hidden_content,
)
from rainlane.functions.times import in_period, parse_date, format_unpadded_date
from rainlane.functions.values import parse_decimal, parse_integer
from rainlane.operators.frames import evaluate_once, repartition_small_scan
from rainlane.operators.weather import parse_observation_dates
from rainlane.operators.weather_checks import (
    PRECIPITATION_COLUMNS,
    WEATHER_VALUE_COLUMNS,
    weather_validation_errors,
)

# One-year date range to download: start inclusive, end exclusive.
DOWNLOAD_PERIOD = (date(2014, 7, 1), date(2015, 7, 1))

PAGE_URL = "http://weather.example/history/airport/{station}/{year}/{month}/{day}/DailyHistory.html"
PAGE_PATH = "{station}/{year}-{month}-{day}.html"
PAGE_PATH_PATTERN = r"\A([^/]+)/(\d{4}-[1-9]\d?-[1-9]\d?)\.html\z"

# Page layout: the ID of the element containing the daily values, the CSS class of the value spans,
# and the 0-based indexes of those spans and of the cells that end with a record year.
HISTORY_ID = "historyTable"
VALUE_CLASS = "wx-value"
VALUE_SPANS = {
    "actual_mean_temp": 0,
    "actual_max_temp": 2,
    "average_max_temp": 3,
    "record_max_temp": 4,
    "actual_min_temp": 5,
    "average_min_temp": 6,
    "record_min_temp": 7,
    "actual_precipitation": 9,
    "average_precipitation": 10,
    "record_precipitation": 11,
}
YEAR_CELLS = {"record_max_temp_year": 9, "record_min_temp_year": 13}
# Marker for trace precipitation, an amount too small to measure.
TRACE = "T"


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Parse each download into ``file_path``, ``fetch_id``, weather values and any rejection ``reasons``."""
    pages_df = repartition_small_scan(pages_df, "file_path", "fetch_id")
    history_df = evaluate_once(
        pages_df, history=element_by_id(strip_hidden_content(F.col("html")), HISTORY_ID)
    )
    spans = elements_by_tag(F.col("history"), "span", VALUE_SPANS.values(), VALUE_CLASS)
    cells = elements_by_tag(F.col("history"), "td", YEAR_CELLS.values())
    element_texts_df = evaluate_once(
        history_df, parts=F.transform(F.concat(spans, cells), text_of)
    )
    layout_error = (
        F.when(F.col("html").isNull(), "no_page")
        .when(F.col("history") == "", "no_table")
        .when(F.exists("parts", lambda text: text.isNull()), "incomplete_table")
    )
    text_exprs = {
        name: F.get("parts", index)
        for index, name in enumerate([*VALUE_SPANS, *YEAR_CELLS])
    }
    year_exprs = {name: _extract_record_year(text_exprs[name]) for name in YEAR_CELLS}
    raw_values_df = evaluate_once(
        element_texts_df, layout_fault=layout_error, **(text_exprs | year_exprs)
    )
    parsed_df = evaluate_once(
        raw_values_df, **{name: _parse_number(name) for name in WEATHER_VALUE_COLUMNS}
    )
    reasons = F.coalesce("layout_fault", weather_validation_errors())
    return parsed_df.select(
        "file_path", "fetch_id", *WEATHER_VALUE_COLUMNS, reasons.alias("reasons")
    )


def parse_latest_pages(pages_df: DataFrame) -> DataFrame:
    """Return the latest :func:`parse_pages` row per path, with ``station`` and ``date`` extracted from the path.

    Invalid paths get a null date and are rejected as ``stray_path``. Pages are parsed before
    deduplication, so the shuffle moves a dozen numbers per page instead of the full HTML.
    """
    latest_page = F.max_by(
        F.struct("fetch_id", *WEATHER_VALUE_COLUMNS, "reasons"), "fetch_id"
    ).alias("page")
    latest_pages_df = parse_pages(pages_df).groupBy("file_path").agg(latest_page)
    station, date_text = (
        F.regexp_extract("file_path", PAGE_PATH_PATTERN, group) for group in (1, 2)
    )
    extracted_df = latest_pages_df.select(
        "file_path", "page.*", station.alias("station"), date_text.alias("date")
    )
    parsed_df = evaluate_once(extracted_df, date=parse_date("date"))
    return parsed_df.withColumn(
        "reasons",
        F.when(F.col("date").isNull(), "stray_path").otherwise(F.col("reasons")),
    )


def select_accepted_days(latest_pages_df: DataFrame) -> DataFrame:
    """Select the station, date and weather values of the valid rows from :func:`parse_latest_pages`."""
    return latest_pages_df.filter("reasons = ''").select(
        "station", "date", *WEATHER_VALUE_COLUMNS
    )


def build_page_manifest(
    stations: DataFrame,
    period: tuple[date, date] = DOWNLOAD_PERIOD,
    url_template: str = PAGE_URL,
) -> DataFrame:
    """Build the page ``url`` and ``file_path`` for each station and day in ``period``. Nothing is fetched."""
    start, end = period
    if end <= start:
        raise ValueError("The period must end after it starts")
    date_range = F.sequence(F.lit(start), F.lit(end - timedelta(days=1)))
    station_days_df = stations.select("station", F.explode(date_range).alias("date"))
    return station_days_df.withColumns(
        {
            "url": _render_template(url_template),
            "file_path": _render_template(PAGE_PATH),
        }
    )


def find_pages_to_refetch(
    stations: DataFrame,
    pages_df: DataFrame,
    observations_df: DataFrame,
    period: tuple[date, date] = DOWNLOAD_PERIOD,
    url_template: str = PAGE_URL,
) -> DataFrame:
    """Return manifest entries that have neither an accepted page nor a valid observation, with a ``reason``."""
    page_status_df = parse_latest_pages(pages_df).selectExpr(
        "file_path", "true AS is_page", "reasons = '' AS is_valid"
    )
    observation_status_df = (
        parse_observation_dates(observations_df)
        .filter(in_period(F.col("date"), *period))
        .select(
            _render_template(PAGE_PATH), F.lit(False), weather_validation_errors() == ""
        )
    )
    path_status_df = (
        page_status_df.union(observation_status_df)
        .groupBy("file_path")
        .agg(
            F.bool_or("is_page").alias("has_page"),
            F.bool_or("is_valid").alias("is_valid"),
        )
    )
    refetch_df = (
        build_page_manifest(stations, period, url_template)
        .join(path_status_df, "file_path", "left")
        .filter("is_valid IS NOT TRUE")
    )
    reason = "CASE has_page WHEN true THEN 'rejected_page' WHEN false THEN 'invalid_row' ELSE 'absent' END AS reason"
    return refetch_df.selectExpr("station", "date", "url", "file_path", reason)


def format_for_station_files(station_days_df: DataFrame) -> DataFrame:
    """Convert dates in :func:`select_accepted_days` output to the unpadded format used in station files."""
    return station_days_df.withColumn("date", format_unpadded_date(F.col("date")))


def _render_template(template: str) -> Column:
    """Fill the template's placeholders with each row's station and unpadded date parts."""
    fields = {
        "station": F.col("station"),
        "year": F.year("date"),
        "month": F.month("date"),
        "day": F.day("date"),
    }
    parts = []
    for literal, field, _, _ in Formatter().parse(template):
        parts += (
            [F.lit(literal), fields[field].cast("string")]
            if field
            else [F.lit(literal)]
        )
    return F.concat(*parts)


def _extract_record_year(cell_text: Column) -> Column:
    return F.btrim(F.substring_index(cell_text, "(", -1), F.lit(") \t\r\n"))


def _parse_number(name: str) -> Column:
    text = F.col(name)
    if name == "actual_precipitation":
        return F.when(text == TRACE, 0.0).otherwise(parse_decimal(text))
    return parse_decimal(text) if name in PRECIPITATION_COLUMNS else parse_integer(text)

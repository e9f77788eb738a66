"""Jobs that process station files and downloaded weather pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainlane.operators import profiling, weather_pages, weather_records
from rainlane.operators.frames import repartition_small_scan
from rainlane.operators.weather import (
    city_readings,
    deduplicate_daily_weather,
    station_readings,
)
from rainlane.operators.weather_checks import (
    WEATHER_VALUE_COLUMNS,
    select_numeric_weather,
    with_weather_validation,
)
from rainlane.plans.inputs import Inputs
from rainlane.sources.csv_files import write_csv
from rainlane.sources.folders import child
from rainlane.sources.page_files import read_page_files, write_page_files
from rainlane.sources.parquet_files import write_partitioned_by_verdict
from rainlane.sources.station_files import fits_file_name_limit, write_station_files
from rainlane.streaming.weather import backfill, load_station_days, station_day_table
from rainlane.workspace import materialize, unique_work_path

HISTOGRAM_BINS = 10


def load_station_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read station files with differing headers into one table of city, date, temperature and precipitation.

    The input table is first staged as raw files. All rows with a valid date are kept, including duplicate days.
    """
    inputs = Inputs(spark, tables_dir)
    return city_readings(
        inputs.as_raw_files("station_weather").station_weather(),
        inputs.table("stations"),
    )


def parse_weather_pages(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse downloaded pages into validated station files.

    Only the latest download of each path is used. Pages that are malformed or inconsistent with their own
    record highs and lows are listed for refetching. Returns the accepted station-days.
    """
    return publish_pages(
        Inputs(spark, tables_dir).table("station_pages"),
        output_dir or unique_work_path(spark, "pages"),
    )


def parse_page_folder(
    spark: SparkSession, pages_dir: str, output_dir: str
) -> DataFrame:
    """Parse a folder of saved pages into validated station files."""
    return publish_pages(read_page_files(spark, pages_dir), output_dir)


def saved_page_weather(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the latest downloaded pages to a folder and return the accepted station-days from that folder.

    Pages already in the folder are included, so it can serve as an archive of all downloads.
    """
    pages_dir = child(output_dir or unique_work_path(spark, "pages"), "saved_pages")
    write_page_files(Inputs(spark, tables_dir).table("station_pages"), pages_dir)
    return weather_pages.select_accepted_days(
        weather_pages.parse_latest_pages(read_page_files(spark, pages_dir))
    )


def publish_pages(pages_df: DataFrame, output_dir: str) -> DataFrame:
    """Write ``weather/<station>.csv`` and ``rejected_pages.csv``, and return the accepted station-days.

    A station whose code is too long for a file name gets no file. Its sound pages are returned, and are
    listed as ``no_file_name``.
    """
    latest_df = materialize(weather_pages.parse_latest_pages(pages_df))
    has_valid_file_name = fits_file_name_limit(F.col("station"))
    writable_df = latest_df.filter(has_valid_file_name & F.col("date").isNotNull())
    formatted_df = weather_pages.format_for_station_files(
        weather_pages.select_accepted_days(writable_df)
    )
    write_station_files(
        formatted_df,
        child(output_dir, "weather"),
        F.to_date("date"),
        also_for=writable_df,
    )
    reasons = F.when(F.col("reasons") != "", F.col("reasons")).when(
        ~has_valid_file_name, "no_file_name"
    )
    rejected_df = latest_df.select("file_path", reasons.alias("reasons")).filter(
        "reasons IS NOT NULL"
    )
    write_csv(rejected_df, child(output_dir, "rejected_pages.csv"))
    return weather_pages.select_accepted_days(latest_df)


def weather_page_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the page to fetch for every station and day of the download year.

    The manifest is input for a downloader; this job does not fetch any pages.
    """
    return weather_pages.build_page_manifest(
        Inputs(spark, tables_dir).table("stations")
    )


def weather_refetch_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the station-days in the download year that still lack valid weather data, with the reason.

    The reason is ``rejected_page``, ``invalid_row`` or ``absent``, in that order of precedence.
    """
    inputs = Inputs(spark, tables_dir)
    return weather_pages.find_pages_to_refetch(
        *map(inputs.table, ("stations", "station_pages", "station_weather"))
    )


def validate_station_weather(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each weather row against its record highs and lows, and write the rows partitioned by validity.

    Returns every row with its failed rules in ``reasons``, which is an empty string for valid rows.
    """
    validated_df = with_weather_validation(
        Inputs(spark, tables_dir).table("station_weather")
    )
    stored_df = write_partitioned_by_verdict(
        validated_df,
        child(output_dir or unique_work_path(spark, "validation"), "checked_weather"),
    )
    return stored_df.select("station", "line_no", "is_valid", "reasons")


def weather_backfill_merge(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store one weather row per station and day, then upsert readings from the accepted pages.

    ``origin`` indicates whether a row was ``kept`` from the station files, ``updated`` or ``inserted``. The
    merge is idempotent. Changed station files are reloaded, with page data taking precedence, and the job
    fails if a previously loaded day is missing from them.
    """
    inputs = Inputs(spark, tables_dir)
    table = station_day_table(
        spark, child(output_dir or unique_work_path(spark, "backfill"), "station_days")
    )
    baseline_df = deduplicate_daily_weather(
        station_readings(inputs.table("station_weather")), table.keys
    )
    load_station_days(table, inputs.version("station_weather"), baseline_df)
    backfill(
        table, f"pages {inputs.version('station_pages')}", inputs.table("station_pages")
    )
    return table.read()


def weather_year_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build per-station chart data for the download year: temperature bands, record extremes and month labels."""
    return weather_records.build_year_chart_data(
        Inputs(spark, tables_dir).table("station_weather")
    )


def record_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the weather rows that tie or break a record high or low temperature, with the margin."""
    return weather_records.record_days(
        Inputs(spark, tables_dir).table("station_weather")
    )


def record_days_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count record-setting hot and cold days per station and year.

    Ties are included, and duplicate days are counted once.
    """
    return weather_records.record_days_by_year(
        Inputs(spark, tables_dir).table("station_weather")
    )


def station_weather_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile each weather column per station to check that values are in the expected range.

    All rows are included, even those with an invalid date. Quartiles are exact.
    """
    numeric_df = select_numeric_weather(
        repartition_small_scan(
            Inputs(spark, tables_dir).table("station_weather"), "station"
        )
    )
    return profiling.numeric_profile(numeric_df, WEATHER_VALUE_COLUMNS, by=["station"])


def station_weather_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a ten-bin histogram of each weather column per station to spot impossible readings."""
    numeric_df = select_numeric_weather(
        repartition_small_scan(
            Inputs(spark, tables_dir).table("station_weather"), "station"
        )
    )
    return profiling.histograms(
        numeric_df, WEATHER_VALUE_COLUMNS, HISTOGRAM_BINS, by=["station"]
    )

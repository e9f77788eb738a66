"""Jobs that build the city-day panel and its variants."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainlane.concurrency import run_concurrently
from rainlane.operators import history, weather
from rainlane.operators.accidents import ANALYSIS_YEARS
from rainlane.operators.calendar import build_holiday_calendar, with_holiday_adjacency
from rainlane.operators.city_days import (
    CITY_KEYS,
    CITY_DAY_KEYS,
    city_day_counts,
    aggregate_station_city_days,
)
from rainlane.operators.frames import available_columns
from rainlane.operators.nearest_station import with_nearest_weather
from rainlane.operators.panel import PANEL_SCHEMA, build_panel
from rainlane.plans.accidents import get_or_build_subset
from rainlane.plans.inputs import PANEL_FILE, Inputs
from rainlane.sources.cache import fingerprint_paths
from rainlane.sources.csv_files import (
    to_struct_type,
    read_csv_with_partial_schema,
    store_csv,
)
from rainlane.sources.csv_records import column_name
from rainlane.sources.folders import child
from rainlane.sources.raw_files import RawFolder
from rainlane.workspace import cache_folder, unique_work_path

EXPORT_TABLES = ("accidents", "stations", "station_weather", "holidays")

OPTIONAL_PANEL_SCHEMA = """
    snow double, visibility double, wind_speed double, is_snowy int, low_visibility int, is_foggy int,
    population bigint, density double, median_income double, accidents_per_100k double"""
_PANEL_ALIASES = {"accidents_per100k": "accidents_per_100k"}


def city_day_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the main panel: daily accidents per city with weather, holiday, calendar and history features.

    The grain is one row per station city and day with at least one accident after cleaning. Each day uses its
    first weather reading, flags default to 0 when weather is missing, and history windows are based on rows,
    not calendar days.
    """
    return Inputs(spark, tables_dir).panel()


def station_city_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the panel for station cities only, matching stations and partitioning history by city and state."""
    inputs = Inputs(spark, tables_dir)
    city_days_df = aggregate_station_city_days(
        inputs.table("accidents"), inputs.table("stations"), paired=True
    )
    return build_panel(
        city_days_df, inputs.readings(), inputs.calendar(), city_keys=CITY_KEYS
    )


def city_day_panel_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the panel with census demographics and accidents per 100,000 residents.

    City name is the only join key, so a city-day is duplicated for each matching census row, and history
    windows include the duplicates.
    """
    inputs = Inputs(spark, tables_dir)
    census_df = (
        inputs.as_raw_files("demographics").demographics().drop("state", "lat", "lng")
    )
    return build_panel(
        inputs.city_days(), inputs.readings(), inputs.calendar(), census_df
    )


def city_day_export(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the input tables as raw files and export the panel from them. Reruns resume from cached results."""
    inputs = Inputs(spark, tables_dir)
    cache_dir = output_dir or cache_folder(spark)
    raw = inputs.as_raw_files(
        *EXPORT_TABLES,
        raw_dir=child(cache_dir, f"raw-{inputs.version(*EXPORT_TABLES)}"),
    )
    return export_panel(
        raw, output_dir or unique_work_path(spark, "export"), cache_dir=cache_dir
    )


def export_panel(
    raw: RawFolder,
    output_dir: str,
    years: Sequence[int] = ANALYSIS_YEARS,
    cache_dir: str | None = None,
) -> DataFrame:
    """Turn a folder of raw files into ``city_day_panel.csv``, sorted by city and date, and return its rows.

    The accidents are those of the listed years, not of the years between them. That subset is the costly
    step, so it is stored, in ``cache_dir`` or beside the panel, and reused until the files change. Every
    weather reading of a city-day gives a row.
    """
    stations_df = raw.stations()
    version = fingerprint_paths(
        raw.spark,
        *[raw.path_of(name) for name in ("accidents", "stations") if raw.has(name)],
    )
    subset_df, weather_df, holidays_df = run_concurrently(
        raw.spark,
        lambda: get_or_build_subset(
            raw.accidents, stations_df, cache_dir or output_dir, version, years
        ),
        raw.station_weather,
        raw.holidays,
    )
    readings_df = weather.city_readings(weather_df, stations_df)
    panel_df = build_panel(
        city_day_counts(subset_df),
        readings_df,
        build_holiday_calendar(holidays_df),
        every_reading=True,
    )
    return store_csv(
        panel_df.orderBy("city", "date", "state"), child(output_dir, PANEL_FILE)
    )


def build_panel_from_files(
    raw: RawFolder, years: tuple[int, int] = ANALYSIS_YEARS
) -> DataFrame:
    """Build the panel for a range of years from raw files, including demographics if available."""
    stations_df = raw.stations()
    city_days_df = aggregate_station_city_days(raw.accidents(), stations_df, years)
    readings_df = weather.city_readings(raw.station_weather(), stations_df)
    return build_panel(
        city_days_df,
        readings_df,
        build_holiday_calendar(raw.holidays()),
        raw.demographics(),
    )


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    """Read all columns of a stored panel, as Parquet if the path ends in ``.parquet`` and as CSV otherwise.

    Known columns are normalised to their canonical names and types, including aliases like ``AccidentsPer100k``.
    """
    schema = to_struct_type(f"{PANEL_SCHEMA}, {OPTIONAL_PANEL_SCHEMA}")
    if not path.rstrip("/").endswith(".parquet"):
        return read_csv_with_partial_schema(spark, path, schema, _PANEL_ALIASES)
    stored_df = spark.read.parquet(path)
    panel_df = stored_df.toDF(
        *[
            _PANEL_ALIASES.get(name, name)
            for name in map(column_name, stored_df.columns)
        ]
    )
    casts = {
        name: F.col(name).try_cast(schema[name].dataType)
        for name in available_columns(panel_df, schema.names)
    }
    return panel_df.withColumns(casts)


def load_holidays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the holiday file into a calendar with one row per date.

    The input table is first staged as a raw file. Rows without a valid date are dropped, and the first row
    for each date supplies the holiday name.
    """
    raw = Inputs(spark, tables_dir).as_raw_files("holidays")
    return build_holiday_calendar(raw.holidays(date_column="holiday_date"))


def holiday_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag city-days that fall on a holiday, the day before one or the day after one.

    Travel peaks around holidays as well as on them. With consecutive holidays, all three flags can be 1.
    """
    inputs = Inputs(spark, tables_dir)
    return with_holiday_adjacency(
        inputs.city_days().select(*CITY_DAY_KEYS, "accident_count"), inputs.calendar()
    )


def weather_condition_flags(
    spark: SparkSession, tables_dir: str, fog_miles: float = weather.FOG_MILES
) -> DataFrame:
    """Add rain, snow, low-visibility and fog flags to each city-day.

    The flags use the same weather reading as the panel. Fog is defined as visibility below
    ``fog_miles``.
    """
    inputs = Inputs(spark, tables_dir)
    weather_df = weather.deduplicate_daily_weather(
        inputs.readings(optional=True).drop("temperature")
    )
    return weather.with_weather_flags(
        weather.with_weather(inputs.city_days().select(*CITY_DAY_KEYS), weather_df),
        fog_miles,
    )


def nearest_station_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join every city-day nationwide to the weather from the city's nearest station.

    Most cities have no station of their own. City coordinates come from the census, and there is no
    maximum distance. Cities without coordinates are kept with null weather.
    """
    inputs = Inputs(spark, tables_dir)
    return with_nearest_weather(
        inputs.all_city_days().select(*CITY_DAY_KEYS, "accident_count"),
        inputs.table("demographics"),
        inputs.table("stations"),
        weather.station_readings(inputs.table("station_weather")),
    )


def dense_daily_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-fill days without accidents and compute calendar-day lags and moving averages.

    Each city and state gets one row per day from its first accident to its last.
    """
    return history.build_dense_history(Inputs(spark, tables_dir).city_days())


def weather_coverage_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the accident days that have weather data and those that default to dry, per city and year.

    The panel treats missing weather as not rainy, so low coverage weakens any rainy-versus-dry comparison.
    """
    inputs = Inputs(spark, tables_dir)
    return weather.audit_weather_coverage(inputs.city_days(), inputs.readings())

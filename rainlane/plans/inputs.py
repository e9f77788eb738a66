"""Intermediate tables shared across jobs, built from a directory of input tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rainlane.concurrency import map_concurrently
from rainlane.operators.accidents import filter_accidents_with_location
from rainlane.operators.calendar import build_holiday_calendar
from rainlane.operators.city_days import city_day_counts, aggregate_station_city_days
from rainlane.operators.demographics import with_census_features
from rainlane.operators.panel import build_panel
from rainlane.operators.weather import OPTIONAL_READINGS, city_readings
from rainlane.sources.cache import fingerprint_paths
from rainlane.sources.csv_files import store_csv
from rainlane.sources.folders import Folder, child
from rainlane.sources.raw_files import RawFolder
from rainlane.sources.tables import read_table, table_path
from rainlane.workspace import unique_work_path

PANEL_FILE = "city_day_panel.csv"


@dataclass(frozen=True)
class Inputs:
    """Lazy DataFrames over the input tables. Spark reads only the tables and columns that a job uses."""

    spark: SparkSession
    tables_dir: str

    def table(self, name: str) -> DataFrame:
        """Read an input table without transformations."""
        return read_table(self.spark, self.tables_dir, name)

    def version(self, *names: str) -> str:
        """Return a fingerprint that changes whenever any of the named tables changes."""
        return fingerprint_paths(
            self.spark, *[table_path(self.tables_dir, name) for name in names]
        )

    def as_raw_files(self, *names: str, raw_dir: str | None = None) -> RawFolder:
        """Export tables as raw files for the file-based jobs, skipping any already fully written to ``raw_dir``."""
        raw_folder = RawFolder(
            self.spark, raw_dir or unique_work_path(self.spark, "raw")
        )
        missing_tables = [
            name
            for name in names
            if not Folder(self.spark, raw_folder.path_of(name)).is_finished()
        ]
        map_concurrently(
            self.spark,
            lambda name: raw_folder.write(name, self.table(name)),
            missing_tables,
        )
        return raw_folder

    def calendar(self) -> DataFrame:
        """Return the holiday calendar, with one row per holiday date."""
        return build_holiday_calendar(self.table("holidays"))

    def readings(self, optional: bool = False) -> DataFrame:
        """Return dated weather readings joined to their city; ``optional`` adds snow, visibility and wind."""
        extra_readings = OPTIONAL_READINGS if optional else ()
        return city_readings(
            self.table("station_weather"), self.table("stations"), extra_readings
        )

    def all_city_days(self) -> DataFrame:
        """Return daily accident counts for all cities and years."""
        return city_day_counts(filter_accidents_with_location(self.table("accidents")))

    def city_days(self) -> DataFrame:
        """Return the panel's base rows: daily accident counts for station cities in the analysis years."""
        return aggregate_station_city_days(
            self.table("accidents"), self.table("stations")
        )

    def panel(self, weather: bool = True, holidays: bool = True) -> DataFrame:
        """Build the city-day panel, optionally omitting the weather or holiday columns."""
        readings = self.readings() if weather else None
        calendar = self.calendar() if holidays else None
        return build_panel(self.city_days(), readings, calendar)

    def weather_panel(self) -> DataFrame:
        """Build the panel with all weather readings and flags, but no holiday columns."""
        return build_panel(self.city_days(), self.readings(optional=True))

    def full_panel(self) -> DataFrame:
        """Build the panel with all weather readings and flags, plus census features and per-capita rate where available."""
        panel = build_panel(
            self.city_days(), self.readings(optional=True), self.calendar()
        )
        return with_census_features(panel, self.table("demographics"))

    def stored_panel(self, output_dir: str) -> DataFrame:
        """Write the panel as CSV to the report directory for traceability, then read it back."""
        return store_csv(self.panel(), child(output_dir, PANEL_FILE))

"""Read and write the raw inputs in their published format: CSV files in a single folder."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainlane.operators.frames import create_literal_df
from rainlane.sources.csv_files import (
    read_csv,
    read_csv_with_partial_schema,
    scan_csv,
    write_csv,
)
from rainlane.sources.csv_records import column_name
from rainlane.sources.folders import Folder, child
from rainlane.sources.station_files import read_station_files, write_station_files
from rainlane.sources.tables import ACCIDENT_CORE_SCHEMA, SCHEMAS

# Each table's path relative to the raw folder. A ``.csv`` path may be a file or a folder of part files.
FILE_NAMES = {
    "accidents": "accidents.csv",
    "holidays": "holidays.csv",
    "demographics": "demographics.csv",
    "stations": "stations.csv",
    "station_weather": "weather",
}

# The weather stations of ten large US cities, used when the folder has no station list.
DEFAULT_STATIONS = (
    ("KCLT", "Charlotte", "NC"),
    ("KCQT", "Los Angeles", "CA"),
    ("KHOU", "Houston", "TX"),
    ("KIND", "Indianapolis", "IN"),
    ("KJAX", "Jacksonville", "FL"),
    ("KMDW", "Chicago", "IL"),
    ("KNYC", "New York", "NY"),
    ("KPHL", "Philadelphia", "PA"),
    ("KPHX", "Phoenix", "AZ"),
    ("KSEA", "Seattle", "WA"),
)

_STATION_SCHEMA = "station string, city string, state string"


def read_accident_file(
    spark: SparkSession, path: str, multiline: bool = True
) -> DataFrame:
    """Read the ID, start time, city, state and severity columns from a wide accident export."""
    return read_csv(spark, path, ACCIDENT_CORE_SCHEMA, {"id": "accident_id"}, multiline)


def read_holiday_file(
    spark: SparkSession, path: str, date_column: str | None = None
) -> DataFrame:
    """Read a holiday list with its dates in ``holiday_date``, adding ``line_no`` in file order if it is missing.

    ``date_column`` is required unless the column is named ``date`` or ``holiday_date``.
    """
    df = scan_csv(spark, path, {"holiday_name": "holiday"})
    default_date_column = "date" if "date" in df.columns else "holiday_date"
    df = df.withColumn(
        "holiday_date", F.col(column_name(date_column or default_date_column))
    )
    if "is_holiday" in df.columns:
        flag_sql = "coalesce(int(try_cast(is_holiday AS boolean)), try_cast(try_cast(is_holiday AS double) AS int))"
        df = df.withColumn("is_holiday", F.expr(flag_sql))
    line_no = (
        F.col("line_no").try_cast("long")
        if "line_no" in df.columns
        else F.monotonically_increasing_id()
    )
    return df.withColumn("line_no", line_no)


def read_demographics_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a census file with arbitrary columns, using declared types for known columns and inferring the rest."""
    return read_csv_with_partial_schema(spark, path, SCHEMAS["demographics"])


@dataclass(frozen=True)
class RawFolder:
    """Reads and writes the raw files listed in ``FILE_NAMES``, with per-table overrides in ``file_names``.

    Disable ``multiline`` if no accident field contains a line break; a large file is then read in a single pass.
    """

    spark: SparkSession
    path: str
    file_names: Mapping[str, str] = field(default_factory=dict)
    multiline: bool = True

    def path_of(self, table: str) -> str:
        """Return the path of a table's raw file."""
        return child(self.path, self._name_of(table))

    def has(self, table: str) -> bool:
        """Return whether a table has a file to read. Files listed in ``file_names`` are assumed to exist."""
        return table in self.file_names or Folder(self.spark, self.path).has(
            self._name_of(table)
        )

    def accidents(self) -> DataFrame:
        """Read the core columns of the accident export."""
        return read_accident_file(self.spark, self.path_of("accidents"), self.multiline)

    def holidays(self, date_column: str | None = None) -> DataFrame:
        """Read the holiday list."""
        return read_holiday_file(self.spark, self.path_of("holidays"), date_column)

    def demographics(self) -> DataFrame | None:
        """Read the census data, or return ``None`` if the folder has none."""
        return (
            read_demographics_file(self.spark, self.path_of("demographics"))
            if self.has("demographics")
            else None
        )

    def stations(self) -> DataFrame:
        """Read the station list, falling back to ``DEFAULT_STATIONS``."""
        if self.has("stations"):
            return read_csv(self.spark, self.path_of("stations"), _STATION_SCHEMA)
        return create_literal_df(self.spark, DEFAULT_STATIONS, _STATION_SCHEMA)

    def station_weather(self) -> DataFrame:
        """Read the weather records from all station files."""
        return read_station_files(self.spark, self.path_of("station_weather"))

    def write(self, table: str, df: DataFrame) -> None:
        """Write a table in its raw format, overwriting any existing copy."""
        if table == "station_weather":
            write_station_files(
                df, self.path_of(table), F.col("line_no"), omit_empty_columns=True
            )
        else:
            write_csv(df, self.path_of(table))

    def _name_of(self, table: str) -> str:
        return self.file_names.get(table, FILE_NAMES[table])

"""The input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from rainlane.sources.folders import child

SCHEMAS = {
    "accidents": """
        accident_id string, provider string, severity int, start_time string, end_time string,
        start_lat double, start_lng double, distance_mi double, description string, street string,
        city string, state string, junction boolean, traffic_signal boolean, crossing boolean,
        received_at timestamp_ntz""",
    "stations": "station string, city string, state string, lat double, lng double",
    "station_weather": """
        station string, line_no bigint, file_index int, obs_date string,
        actual_mean_temp int, actual_min_temp int, actual_max_temp int,
        average_min_temp int, average_max_temp int, record_min_temp int, record_max_temp int,
        record_min_temp_year string, record_max_temp_year string,
        actual_precipitation double, average_precipitation double, record_precipitation double,
        snow double, visibility double, wind_speed double""",
    "station_pages": "fetch_id bigint, file_path string, fetched_at timestamp_ntz, html string",
    "holidays": """
        line_no bigint, holiday_date string, holiday string,
        weekday_name string, month_no int, day_no int, year_no int""",
    "demographics": """
        city string, state string, population bigint, density double, median_income double,
        lat double, lng double""",
    "risk_forecasts": """
        forecast_id bigint, model_name string, city string, state string, forecast_date date,
        issued_at timestamp_ntz, risk_score double, predicted_count double""",
}

# The columns of the accident export that the city-day jobs need.
ACCIDENT_CORE_SCHEMA = (
    "accident_id string, start_time string, city string, state string, severity int"
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` (a file or folder) with its declared schema, matching columns by name."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def table_path(tables_dir: str, name: str) -> str:
    """Return the path of a Parquet table."""
    return child(tables_dir, f"{name}.parquet")

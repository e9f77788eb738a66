"""Incrementally update weather tables from downloaded pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rainlane.operators.weather import MAIN_READINGS, STATION_DAY_KEYS
from rainlane.operators.weather_pages import parse_latest_pages
from rainlane.sources.keyed_table import KeyedTable
from rainlane.streaming.replay import ChangedInputError
from rainlane.streaming.runner import start_foreach_batch

STATION_DAY_SCHEMA = (
    "station string, date date, temperature double, precipitation double, origin string"
)
PAGE_SCHEMA = """
    station string, date date, fetch_id bigint, is_accepted boolean, temperature double, precipitation double"""

_STATION_FILES_LABEL = "station files"


def station_day_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the target table for :func:`backfill`."""
    return KeyedTable(spark, path, STATION_DAY_SCHEMA, STATION_DAY_KEYS)


def page_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the target table for :func:`start_newest_pages`."""
    return KeyedTable(spark, path, PAGE_SCHEMA, STATION_DAY_KEYS)


def load_station_days(table: KeyedTable, version: str, station_days: DataFrame) -> None:
    """Upsert all station-days from the station files, unless ``version`` is the most recently loaded one.

    Readings backfilled from a page take precedence over the station files.
    """
    prior_loads = [
        change_id
        for change_id in table.applied()
        if change_id.startswith(_STATION_FILES_LABEL)
    ]
    if f"{_STATION_FILES_LABEL} {len(prior_loads)} {version}" in prior_loads:
        return
    upserts = station_days.withColumn("origin", F.lit("kept"))
    if prior_loads:
        existing = table.read()
        keys = list(STATION_DAY_KEYS)
        if (
            not existing.filter("origin != 'inserted'")
            .join(station_days, keys, "left_anti")
            .isEmpty()
        ):
            raise ChangedInputError(
                f"The station files have lost days of {table.path}; use a new output folder"
            )
        backfilled = existing.filter("origin != 'kept'")
        updated = backfilled.join(station_days, keys, "left_semi").withColumn(
            "origin", F.lit("updated")
        )
        upserts = (
            upserts.join(backfilled, keys, "left_anti")
            .select(existing.columns)
            .unionByName(updated)
        )
    table.upsert(f"{_STATION_FILES_LABEL} {len(prior_loads) + 1} {version}", upserts)


def backfill(table: KeyedTable, change_id: str, pages: DataFrame) -> None:
    """Upsert the accepted pages. A day's ``origin`` is ``updated`` if the station files had it, else ``inserted``."""

    def with_origin(incoming: DataFrame, existing: DataFrame) -> DataFrame:
        origin = F.when(F.col("origin") != "inserted", "updated").otherwise("inserted")
        existing_origins = existing.select(*STATION_DAY_KEYS, "origin")
        return incoming.join(
            existing_origins, list(STATION_DAY_KEYS), "left"
        ).withColumn("origin", origin)

    table.merge(
        change_id, _latest_page_readings(pages).filter("is_accepted"), with_origin
    )


def start_newest_pages(
    pages: DataFrame, table: KeyedTable, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts each station-day's latest download, valid or not, regardless of arrival order."""

    def filter_newer(incoming: DataFrame, existing: DataFrame) -> DataFrame:
        existing_ids = existing.select(
            *STATION_DAY_KEYS, F.col("fetch_id").alias("held_id")
        )
        return incoming.join(existing_ids, list(STATION_DAY_KEYS), "left").filter(
            "held_id IS NULL OR fetch_id > held_id"
        )

    def merge_batch(change_id: str, batch: DataFrame) -> None:
        table.merge(change_id, _latest_page_readings(batch), filter_newer)

    return start_foreach_batch(pages, table, merge_batch, interval)


def _latest_page_readings(pages: DataFrame) -> DataFrame:
    """Return the latest page's readings per station-day; readings are null if that page was rejected."""
    is_accepted = F.col("reasons") == ""
    readings = [
        F.when(is_accepted, F.col(source).cast("double")).alias(name)
        for source, name in MAIN_READINGS.items()
    ]
    latest_pages = parse_latest_pages(pages).filter("date IS NOT NULL")
    return latest_pages.select(
        *STATION_DAY_KEYS, "fetch_id", is_accepted.alias("is_accepted"), *readings
    )

"""Tables updated incrementally from a stream of raw accident records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rainlane.functions.times import in_dates
from rainlane.functions.values import HIGH_SEVERITY_THRESHOLD
from rainlane.operators.accidents import (
    filter_station_cities,
    filter_accidents_with_location,
    filter_complete_accidents,
)
from rainlane.operators.city_days import (
    CITY_KEYS,
    CITY_DAY_KEYS,
    TOTALS_SCHEMA,
    merge_totals,
    aggregate_city_day_totals,
    with_severity_measures,
)
from rainlane.operators.panel import with_day_features
from rainlane.operators.weather import with_weather
from rainlane.sources.keyed_table import KeyedTable
from rainlane.streaming.runner import start_foreach_batch
from rainlane.workspace import materialize

WINDOW_DAYS = 7

WINDOW_SCHEMA = "city string, state string, window_start date, accident_count bigint, severe_count bigint"
ALERT_SCHEMA = """
    city string, state string, date date, accident_id string, severity int,
    temperature double, precipitation double, is_rainy int, is_holiday int"""


def totals_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the target table for :func:`start_city_day_totals`."""
    return KeyedTable(
        spark,
        path,
        f"{TOTALS_SCHEMA}, average_severity double, high_severity_flag int",
        CITY_DAY_KEYS,
    )


def window_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the target table for :func:`start_weekly_windows`."""
    return KeyedTable(
        spark, path, WINDOW_SCHEMA, (*CITY_KEYS, "window_start"), day="window_start"
    )


def alert_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the target table for :func:`start_severe_day_alerts`."""
    return KeyedTable(spark, path, ALERT_SCHEMA, CITY_DAY_KEYS)


def start_city_day_totals(
    accidents: DataFrame, table: KeyedTable, interval: str | None = None
) -> StreamingQuery:
    """Start a query that merges each micro-batch of accidents into the city-day totals."""

    def combine_totals(updates_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        return with_severity_measures(
            merge_totals(updates_df.unionByName(existing_df.select(updates_df.columns)))
        )

    def process_batch(change_id: str, batch_df: DataFrame) -> None:
        table.merge(
            change_id,
            aggregate_city_day_totals(filter_accidents_with_location(batch_df)),
            combine_totals,
        )

    return start_foreach_batch(accidents, table, process_batch, interval)


def start_weekly_windows(
    accidents: DataFrame,
    table: KeyedTable,
    stations: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that counts complete accident records per city in seven-day windows that slide by one day."""

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*table.keys).agg(
            *[F.sum(name).alias(name) for name in ("accident_count", "severe_count")]
        )

    def process_batch(change_id: str, batch_df: DataFrame) -> None:
        daily_counts_df = (
            filter_complete_accidents(batch_df)
            .groupBy(*CITY_DAY_KEYS)
            .agg(
                F.count("accident_id").alias("accident_count"),
                F.count(
                    F.when(
                        F.col("severity") >= HIGH_SEVERITY_THRESHOLD,
                        F.col("accident_id"),
                    )
                ).alias("severe_count"),
            )
        )
        # Explode the daily aggregates into windows, rather than the individual accidents.
        window_start = F.explode(
            F.array(*[F.date_sub("date", offset) for offset in range(WINDOW_DAYS)])
        )
        windows_df = sum_counts(
            filter_station_cities(daily_counts_df, stations).withColumn(
                "window_start", window_start
            )
        )
        table.merge(
            change_id,
            windows_df,
            lambda updates_df, existing_df: sum_counts(
                updates_df.unionByName(existing_df)
            ),
        )

    return start_foreach_batch(accidents, table, process_batch, interval)


def start_severe_day_alerts(
    accidents: DataFrame,
    table: KeyedTable,
    stations: DataFrame,
    weather: DataFrame,
    calendar: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that writes one alert per city-day when its first severe accident arrives.

    The alert records the city-day's most severe accident in that micro-batch.
    """

    def process_batch(change_id: str, batch_df: DataFrame) -> None:
        severe_df = filter_complete_accidents(batch_df).filter(
            F.col("severity") >= HIGH_SEVERITY_THRESHOLD
        )
        most_severe_df = severe_df.groupBy(*CITY_DAY_KEYS).agg(
            F.max(F.struct("severity", "accident_id")).alias("worst")
        )
        candidates_df = materialize(
            filter_station_cities(most_severe_df, stations).select(
                *CITY_DAY_KEYS, "worst.*"
            )
        )
        alerts_df = candidates_df.join(
            table.read_matching(candidates_df), list(CITY_DAY_KEYS), "left_anti"
        )
        dates = [day for (day,) in candidates_df.select("date").distinct().collect()]
        table.upsert(
            change_id,
            with_day_features(
                with_weather(alerts_df, weather.filter(in_dates("date", dates))),
                calendar,
            ),
        )

    return start_foreach_batch(accidents, table, process_batch, interval)

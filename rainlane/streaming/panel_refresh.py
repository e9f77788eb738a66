"""Incrementally refresh the stored city-day panel, one delivery of accidents at a time."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainlane.concurrency import map_concurrently
from rainlane.operators.accidents import (
    filter_station_cities,
    filter_complete_accidents,
)
from rainlane.operators.city_days import (
    CITY_DAY_KEYS,
    merge_totals,
    aggregate_city_day_totals,
    with_severity_measures,
)
from rainlane.operators.frames import union_by_name
from rainlane.operators.history import SPAN, history_window, with_history_features
from rainlane.operators.panel import PANEL_SCHEMA, with_day_features
from rainlane.operators.weather import with_weather
from rainlane.sources.keyed_table import KeyedTable
from rainlane.workspace import materialize

# Stored alongside the panel columns so that a daily mean can be updated exactly for late-arriving accidents.
_SUM_COLUMNS = ("severity_sum", "severity_count")


def panel_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the target table for :class:`IncrementalPanel`."""
    schema = ", ".join([PANEL_SCHEMA, *[f"{name} bigint" for name in _SUM_COLUMNS]])
    return KeyedTable(spark, path, schema, CITY_DAY_KEYS, counted_by="city")


@dataclass(frozen=True)
class IncrementalPanel:
    """An incrementally updated panel. After each delivery it matches a full rebuild from all accidents so far."""

    table: KeyedTable
    stations: DataFrame
    weather: DataFrame
    calendar: DataFrame

    def read(self) -> DataFrame:
        """Read the current panel."""
        return self.table.read().drop(*_SUM_COLUMNS)

    def apply(self, deliveries: Mapping[str, DataFrame]) -> None:
        """Apply named deliveries of raw accidents in order, one upsert each, skipping those already applied.

        Reads only the new accidents and the surrounding month partitions of the stored panel. Writes only the
        affected city-days and the six rows after each, whose history features depend on them.
        """
        pending = {
            change_id: df
            for change_id, df in deliveries.items()
            if not self.table.is_applied(change_id)
        }
        for change_id, rollup in zip(
            pending, map_concurrently(self.table.spark, self._roll_up, pending.values())
        ):
            self.table.upsert(change_id, self._changed_rows(*rollup))

    def _roll_up(self, df: DataFrame) -> tuple[DataFrame, date | None]:
        """Aggregate a delivery by city-day and return the totals and their earliest date."""
        totals_df = materialize(
            filter_station_cities(
                aggregate_city_day_totals(filter_complete_accidents(df)), self.stations
            )
        )
        return totals_df, totals_df.agg(F.min("date")).first()[0]

    def _changed_rows(self, updates_df: DataFrame, min_date: date | None) -> DataFrame:
        if min_date is None:
            return self.table.read(months=[])
        affected_df = materialize(_find_affected_months(self.table, updates_df))
        months = [
            month
            for (month,) in affected_df.select("stored_month").distinct().collect()
        ]

        def filter_affected_city_months(df: DataFrame) -> DataFrame:
            return df.withColumn("stored_month", self.table.month()).join(
                affected_df, affected_df.columns, "left_semi"
            )

        existing_df = self.table.read(months, filter_affected_city_months).select(
            updates_df.columns
        )
        combined_df = union_by_name(
            [updates_df.withColumn("is_new", F.lit(True)), existing_df]
        )
        totals_df = merge_totals(
            combined_df.repartition("city"), F.bool_or("is_new").alias("is_new")
        )
        is_changed = F.bool_or("is_new").over(history_window().rowsBetween(1 - SPAN, 0))
        changed_df = (
            with_history_features(with_severity_measures(totals_df))
            .withColumn("is_changed", is_changed)
            .filter("is_changed")
        )
        recent_weather_df = self.weather.filter(
            (F.col("date") >= min_date) & self.table.month().isin(months)
        )
        return with_day_features(
            with_weather(changed_df, recent_weather_df), self.calendar
        )


def _find_affected_months(table: KeyedTable, updates_df: DataFrame) -> DataFrame:
    """Return the ``city`` and ``stored_month`` pairs that may hold an updated row or any row within six rows of one."""
    changed_df = updates_df.select(
        "city", table.month().alias("month"), F.lit(True).alias("is_changed")
    ).distinct()
    counts_df = table.month_sizes().join(changed_df, "city", "left_semi")
    months_df = counts_df.join(changed_df, ["city", "month"], "full").fillna(
        {"rows": 0}
    )
    window_asc, window_desc = (
        f"OVER (PARTITION BY city ORDER BY month {order})" for order in ("ASC", "DESC")
    )
    cumulative_df = months_df.selectExpr("*", f"sum(rows) {window_asc} AS rows_so_far")
    prev_gap_sql = (
        f"rows_so_far - rows - max(if(is_changed, rows_so_far, NULL)) {window_asc}"
    )
    next_gap_sql = (
        f"min(if(is_changed, rows_so_far - rows, NULL)) {window_desc} - rows_so_far"
    )
    gaps_df = cumulative_df.selectExpr(
        "city",
        "month AS stored_month",
        f"least({prev_gap_sql}, {next_gap_sql}) AS between",
    )
    return gaps_df.filter(F.col("between") < SPAN - 1).drop("between")

"""Score incoming weather records for the risk of a severe accident."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainlane.models.serving import score
from rainlane.operators.city_days import CITY_DAY_KEYS
from rainlane.operators.history import history_window, with_history_features
from rainlane.operators.panel import with_day_features
from rainlane.operators.weather import city_readings
from rainlane.workspace import with_known_size

SCORE_SCHEMA = "station string, line_no bigint, city string, state string, date date, probability double"


@dataclass(frozen=True)
class RiskScorer:
    """A fitted risk model and the lookup tables needed to score dates later than ``after``.

    A record's history features come from earlier accident days with the same city name, which requires
    an as-of join. Each accident day's features are valid until the next accident day, or until ``horizon``,
    the day after the last known one. These validity intervals (``stretches``) are bucketed by the weeks
    they overlap, so a plain equi-join matches each record with at most seven candidates.
    """

    model: PipelineModel
    stretches: DataFrame
    stations: DataFrame
    calendar: DataFrame
    after: date
    horizon: date

    @classmethod
    def of(
        cls,
        model: PipelineModel,
        city_days: DataFrame,
        stations: DataFrame,
        calendar: DataFrame,
        after: date,
    ) -> "RiskScorer":
        """Build a scorer, precomputing history features from the city-day counts once for all batches."""
        horizon = max(
            city_days.agg(F.max("date")).first()[0] or after, after
        ) + timedelta(days=1)
        intervals = with_history_features(city_days).select(
            F.col("city").alias("known_city"),
            F.date_add(F.greatest("date", F.lit(after)), 1).alias("known_from"),
            F.coalesce(F.lead("date").over(history_window()), F.lit(horizon)).alias(
                "known_until"
            ),
            F.col("accident_count").cast("double").alias("accident_count_lag1"),
            F.col("accident_count_7d_ma").alias("prior_count_mean"),
        )
        weeks = F.explode(
            F.sequence(
                _epoch_week(F.col("known_from")), _epoch_week(F.col("known_until"))
            )
        )
        bucketed = with_known_size(
            intervals.filter("known_from <= known_until").withColumn(
                "known_week", weeks
            )
        )
        return cls(model, bucketed, stations, calendar, after, horizon)

    def scores(self, lines: DataFrame) -> DataFrame:
        """Return a risk probability per weather record from a listed station; ``lines`` may be streaming or batch."""
        readings = city_readings(lines, self.stations).filter(
            F.col("state").isNotNull() & (F.col("date") > self.after)
        )
        as_of_date = F.least("date", F.lit(self.horizon))
        same_bucket = (F.col("city") == F.col("known_city")) & (
            _epoch_week(as_of_date) == F.col("known_week")
        )
        join_condition = same_bucket & as_of_date.between(
            F.col("known_from"), F.col("known_until")
        )
        features = with_day_features(readings, self.calendar).join(
            self.stretches, join_condition, "left"
        )
        return score(self.model, features).select(
            "station", "line_no", *CITY_DAY_KEYS, "probability"
        )


def _epoch_week(date_col: Column) -> Column:
    return F.floor(F.unix_date(date_col) / 7)

"""Lag and moving average features for each city's accident counts.

By default, windows are partitioned by city name, ordered by date and then state, and ignore gaps
between dates. A window partition has one row per state and day regardless of the number of accidents,
so its size is bounded by the date range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rainlane.operators.city_days import CITY_KEYS, CITY_DAY_KEYS
from rainlane.operators.joins import SALT_BUCKETS

# Moving average window size, in rows or days.
SPAN = 7


def history_window(
    by: Sequence[str] = ("city",), tiebreakers: Sequence[str] = ()
) -> WindowSpec:
    """Return the window spec for history features; ``tiebreakers`` order the rows within a city-day."""
    return Window.partitionBy(*by).orderBy(
        "date", "state", *[F.asc_nulls_last(name) for name in tiebreakers]
    )


def with_history_features(
    city_days: DataFrame, by: Sequence[str] = ("city",)
) -> DataFrame:
    """Add the lag-1 accident count and its moving average over the current and six preceding rows.

    Pass ``by=("city", "state")`` to separate cities with the same name in different states.
    """
    return city_days.withColumns(_history_columns(history_window(by)))


def with_history_features_for_duplicates(
    df: DataFrame, tiebreakers: Sequence[str], by: Sequence[str] = ("city",)
) -> DataFrame:
    """Add the :func:`with_history_features` columns when a join has duplicated city-days any number of times.

    All duplicates of a city-day have the same count. For a row preceded by seven of them, both features
    therefore equal that count, and excluding the row does not affect any other row's features. Such rows
    are identified within each salt bucket and bypass the city's window, which keeps its size bounded.
    """
    salted_window = history_window([*CITY_DAY_KEYS, "_lane"], tiebreakers)
    salted = df.withColumn("_lane", F.spark_partition_id() % SALT_BUCKETS)
    flagged = salted.withColumn(
        "_bypass",
        F.when(
            F.row_number().over(salted_window) > SPAN,
            F.xxhash64(*CITY_DAY_KEYS, "_lane"),
        ),
    )
    features = {
        name: F.when(F.col("_bypass").isNull(), value).otherwise(
            F.col("accident_count")
        )
        for name, value in _history_columns(
            history_window([*by, "_bypass"], tiebreakers)
        ).items()
    }
    return flagged.withColumns(features).drop("_lane", "_bypass")


def with_prior_mean(city_days: DataFrame, by: Sequence[str] = ("city",)) -> DataFrame:
    """Add ``prior_count_mean``, the mean count over the seven preceding rows.

    Models use it to avoid target leakage, since the moving average includes the count being predicted.
    """
    return city_days.withColumn(
        "prior_count_mean",
        F.avg("accident_count").over(history_window(by).rowsBetween(-SPAN, -1)),
    )


def build_dense_history(city_days: DataFrame) -> DataFrame:
    """Zero-fill missing dates between each city's first and last accident, then add daily lags and moving averages."""
    date_window = Window.partitionBy(*CITY_KEYS).orderBy("date")
    days_to_next = F.coalesce(
        F.datediff(F.lead("date").over(date_window), "date"), F.lit(1)
    )
    dense = (
        city_days.withColumn("days_to_next", days_to_next)
        .selectExpr("*", "explode(sequence(0, days_to_next - 1)) AS step")
        .selectExpr(
            *CITY_KEYS,
            "date_add(date, step) AS date",
            "if(step = 0, accident_count, 0) AS accident_count"
        )
    )
    return dense.withColumns(
        {
            "count_lag1": F.lag("accident_count").over(date_window),
            "count_ma7": F.avg("accident_count").over(
                date_window.rowsBetween(1 - SPAN, 0)
            ),
            "prior_ma7": F.avg("accident_count").over(
                date_window.rowsBetween(-SPAN, -1)
            ),
        }
    )


def _history_columns(window: WindowSpec) -> dict[str, Column]:
    return {
        "accident_count_lag1": F.lag("accident_count").over(window).cast("double"),
        "accident_count_7d_ma": F.avg("accident_count").over(
            window.rowsBetween(1 - SPAN, 0)
        ),
    }

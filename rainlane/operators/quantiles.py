"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds a group's distinct values in one task's memory. This module instead counts
each distinct value, computes cumulative counts across tasks, and derives quantiles as ordinary aggregates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainlane.operators.ranking import with_running_totals

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def value_counts(
    df: DataFrame, value_col: str, by: Sequence[str] = (), also: Sequence[Column] = ()
) -> DataFrame:
    """Return each distinct ``value`` per group with its count in ``copies``. The count for null is 0."""
    return df.groupBy(*by, F.col(value_col).alias("value")).agg(
        F.count(value_col).alias("copies"), *also
    )


def cumulative_value_counts(
    df: DataFrame, value_col: str, by: Sequence[str] = (), also: Sequence[Column] = ()
) -> DataFrame:
    """Return :func:`value_counts` with ``copies_before`` (the number of smaller values) and ``copies_total``."""
    return with_running_totals(
        value_counts(df, value_col, by, also), ["value"], ["copies"], by
    )


def quantile(p: float) -> Column:
    """Aggregate :func:`cumulative_value_counts` to the quantile interpolated at zero-based position ``p * (n - 1)``."""
    position = f"{p}D * (copies_total - 1)"
    lower_value = f"max(value) FILTER (WHERE copies_before <= floor({position}))"
    upper_value = f"max(value) FILTER (WHERE copies_before <= ceil({position}))"
    return F.expr(
        f"{lower_value} + ({upper_value} - {lower_value}) * max({position} % 1)"
    )


def quartiles() -> list[Column]:
    """Return the ``q1``, ``median`` and ``q3`` aggregates over :func:`cumulative_value_counts`."""
    return [quantile(p).alias(name) for name, p in QUARTILES.items()]


def weighted_mean() -> Column:
    """Aggregate :func:`value_counts` to the mean of ``value``, weighted by ``copies``."""
    return F.expr("try_divide(sum(double(value) * copies), sum(copies))")

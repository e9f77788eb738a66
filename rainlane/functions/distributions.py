"""Tail probabilities computed with the Commons Math special functions bundled with Spark."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Smaller probabilities are reported as 0 because doubles lose precision near this magnitude.
MIN_PROBABILITY = 1e-300


def student_t_two_sided(t: Column, degrees_of_freedom: Column) -> Column:
    """Return the two-sided p-value of ``t`` under Student's t-distribution."""
    return f_upper_tail(t * t, F.lit(1.0), degrees_of_freedom)


def f_upper_tail(f: Column, df_between: Column, df_within: Column) -> Column:
    """Return the upper-tail probability of ``f`` under the F-distribution."""
    x = F.try_divide(df_within, df_within + df_between * f)
    return _compute_probability(
        "Beta", "regularizedBeta", x, df_within / 2, df_between / 2
    )


def normal_two_sided(z: Column) -> Column:
    """Return the two-sided p-value of ``z`` under the standard normal distribution."""
    return _compute_probability("Erf", "erfc", F.abs(z) / math.sqrt(2))


def _compute_probability(
    class_name: str, method: str, x: Column, *shape_params: Column
) -> Column:
    result = F.java_method(
        F.lit(f"org.apache.commons.math3.special.{class_name}"),
        F.lit(method),
        x,
        *shape_params,
    )
    probability = F.when(x.isNotNull(), result.cast("double"))
    return F.when(probability < MIN_PROBABILITY, 0.0).otherwise(probability)

"""Single-pass, bounded-memory approximate profiling for high-cardinality columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainlane.operators.profiling import column_value_exprs
from rainlane.operators.quantiles import QUARTILES

# Sketch sizes: a rank error of at most 1/4000, and a distinct count with a standard error of 0.8%.
QUANTILE_ACCURACY = 4000
DISTINCT_SKETCH_BITS = 14


def approximate_quartiles(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute exact count, min and max and approximate quartiles per group and ``measure`` in bounded memory."""
    probabilities = list(QUARTILES.values())
    summary_exprs = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count(name).alias("value_count"),
            F.min(name).alias("min"),
            F.percentile_approx(name, probabilities, QUANTILE_ACCURACY).alias(
                "estimates"
            ),
            F.max(name).alias("max"),
        )
        for name in columns
    ]
    quartile_exprs = [
        f"estimates[{index}] AS {name}" for index, name in enumerate(QUARTILES)
    ]
    return (
        df.groupBy(*by)
        .agg(F.array(*summary_exprs).alias("summaries"))
        .select(*by, F.inline("summaries"))
        .filter("value_count > 0")
        .selectExpr(*by, "measure", "value_count", "min", *quartile_exprs, "max")
    )


def approximate_profile(df: DataFrame) -> DataFrame:
    """Compute each column's exact non-missing count and approximate distinct count in bounded memory."""
    profile_exprs = []
    for name, value_expr in column_value_exprs(df, df.columns).items():
        # Hash the values first: HLL sketches support only some types and ignore empty strings.
        sketch = f"hll_sketch_agg(if({value_expr} IS NULL, NULL, xxhash64({value_expr})), {DISTINCT_SKETCH_BITS})"
        profile_exprs.append(
            f"""struct('{name}' AS column_name, count(*) AS row_count, count({value_expr}) AS value_count,
                       hll_sketch_estimate({sketch}) AS distinct_estimate)"""
        )
    return df.selectExpr(f"array({', '.join(profile_exprs)}) AS lines").selectExpr(
        "inline(lines)"
    )

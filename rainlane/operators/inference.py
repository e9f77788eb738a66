"""Hypothesis tests that compute p-values from aggregated moments or counts.

A test that is undefined for its input reports its sample sizes with null results and does not reject.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainlane.functions.distributions import (
    f_upper_tail,
    normal_two_sided,
    student_t_two_sided,
)
from rainlane.operators.joins import join_lookup
from rainlane.operators.moments import is_constant, pearson_r
from rainlane.operators.ranking import with_running_totals
from rainlane.workspace import materialize

# Default significance level: the null hypothesis is rejected below this p-value.
SIGNIFICANCE = 0.05


def welch_tests(
    df: DataFrame,
    comparisons: Sequence[tuple[str, str]],
    by: Sequence[str] = (),
    alpha: float = SIGNIFICANCE,
) -> DataFrame:
    """Run a two-sided Welch's t-test (flag 1 minus flag 0) for each ``(flag, measure)`` in a single pass."""
    test_structs_sql = ", ".join(
        f"struct('{flag}' AS flag, '{measure}' AS measure, {_cohort_aggregates_sql(flag, measure, 1)}, {_cohort_aggregates_sql(flag, measure, 0)})"
        for flag, measure in comparisons
    )
    moments = (
        df.groupBy(*by)
        .agg(F.expr(f"array({test_structs_sql}) AS tests"))
        .select(*by, F.inline("tests"))
    )
    is_defined = "n1 > 1 AND n0 > 1 AND noise1 + noise0 > 0"
    degrees_of_freedom = "pow(noise1 + noise0, 2) / (pow(noise1, 2) / (n1 - 1) + pow(noise0, 2) / (n0 - 1))"
    test_stats = moments.selectExpr(
        *by,
        *("flag", "measure", "n1", "n0", "mean1", "mean0"),
        f"CASE WHEN {is_defined} THEN (mean1 - mean0) / sqrt(noise1 + noise0) END AS statistic",
        f"CASE WHEN {is_defined} THEN {degrees_of_freedom} END AS df",
    )
    return with_significance(
        test_stats, student_t_two_sided(F.col("statistic"), F.col("df")), alpha
    )


def pearson_test(
    df: DataFrame, x: str, y: str, by: Sequence[str] = (), alpha: float = SIGNIFICANCE
) -> DataFrame:
    """Compute the Pearson correlation ``r`` over complete pairs and test whether it differs from zero."""
    pair_count = F.regr_count(x, y)
    correlations = df.groupBy(*by).agg(
        pair_count.alias("pair_count"),
        F.when(pair_count > 2, pearson_r(x, y)).alias("r"),
    )
    return with_significance(correlations, _correlation_p_value(), alpha)


def spearman_test(
    df: DataFrame, x: str, y: str, alpha: float = SIGNIFICANCE
) -> DataFrame:
    """Test the Spearman correlation ``r`` over all complete pairs, using average ranks for ties.

    Duplicate pairs are aggregated into counts first, so only each column's distinct values are ranked.
    """
    complete_pairs = df.selectExpr(f"double({x}) AS x", f"double({y}) AS y").dropna()
    pairs = materialize(
        complete_pairs.groupBy("x", "y").agg(F.count("*").alias("copies"))
    )
    unpivoted = pairs.unpivot("copies", ["x", "y"], "axis", "value")
    counts = unpivoted.groupBy("axis", "value").agg(F.sum("copies").alias("n"))
    cumulative_counts = with_running_totals(counts, ["value"], ["n"], by=["axis"])
    for axis in ("x", "y"):
        centred_ranks = cumulative_counts.filter(F.col("axis") == axis).selectExpr(
            f"value AS {axis}", f"n_before + (n - n_total) / 2 AS {axis}_rank"
        )
        pairs = join_lookup(pairs, centred_ranks, [axis], "inner")
    return _rank_correlation(pairs, (), alpha)


def spearman_tests(
    df: DataFrame, x: str, y: str, by: Sequence[str], alpha: float = SIGNIFICANCE
) -> DataFrame:
    """Run :func:`spearman_test` per group in one shuffle. Groups must be bounded in size, e.g. one city's days."""
    is_complete = F.col(x).isNotNull() & F.col(y).isNotNull()

    def centred_rank(name: str) -> Column:
        window = Window.partitionBy(*by).orderBy(
            F.when(is_complete, F.col(name)).asc_nulls_last()
        )
        min_rank = F.rank().over(window)
        max_rank = F.count_if(is_complete).over(window)
        pair_count = F.count_if(is_complete).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        return (min_rank + max_rank - pair_count - 1) / 2

    columns = {
        "copies": is_complete.cast("long"),
        "x_rank": centred_rank(x),
        "y_rank": centred_rank(y),
    }
    return _rank_correlation(df.withColumns(columns), by, alpha)


def mann_whitney_test(
    df: DataFrame, measure: str, flag: str, alpha: float = SIGNIFICANCE
) -> DataFrame:
    """Run a Mann-Whitney U test of flag 1 vs. flag 0 (normal approximation with tie and continuity corrections)."""
    counts = (
        df.filter(f"{measure} IS NOT NULL AND {flag} IN (0, 1)")
        .groupBy(measure)
        .agg(
            F.count_if(F.col(flag) == 1).alias("ones"),
            F.count_if(F.col(flag) == 0).alias("zeros"),
        )
    )
    rank_stats = with_running_totals(counts, [measure], ["zeros"]).selectExpr(
        "coalesce(sum(ones), 0) AS n1",
        "coalesce(sum(zeros), 0) AS n0",
        "sum(ones * (zeros_before + zeros / 2)) AS wins",
        "sum(pow(ones + zeros, 3) - ones - zeros) AS ties",
        "count(*) AS distinct_values",
    )
    centred_u = "wins - double(n1) * n0 / 2"
    u_stddev = "sqrt(double(n1) * n0 / 12 * (n1 + n0 + 1 - ties / (double(n1 + n0) * (n1 + n0 - 1))))"
    test_stats = rank_stats.selectExpr(
        "n1",
        "n0",
        "CASE WHEN n1 > 0 AND n0 > 0 THEN wins END AS u",
        f"""CASE WHEN n1 > 0 AND n0 > 0 AND distinct_values > 1
            THEN sign({centred_u}) * greatest(abs({centred_u}) - 0.5D, 0) / {u_stddev} END AS z""",
    )
    return with_significance(test_stats, normal_two_sided(F.col("z")), alpha)


def anova_test(
    df: DataFrame, measure: str, group: str, alpha: float = SIGNIFICANCE
) -> DataFrame:
    """Run a one-way ANOVA across the categories of ``group``."""
    group_stats = (
        df.dropna(subset=[measure, group])
        .groupBy(group)
        .agg(
            F.count("*").alias("n"),
            F.avg(measure).alias("mean"),
            F.when(is_constant(measure), 0)
            .otherwise(F.var_pop(measure))
            .alias("variance"),
        )
    )
    pooled_stats = group_stats.selectExpr(
        "coalesce(sum(n), 0) AS size",
        "int(count(*)) AS group_count",
        "sum(n * variance) AS within",
        "sum(n * mean) / sum(n) AS grand_mean",
        "collect_list(struct(n, mean)) AS categories",
    )
    ss_between = "aggregate(categories, 0D, (total, c) -> total + c.n * pow(c.mean - grand_mean, 2))"
    test_stats = pooled_stats.selectExpr(
        "size",
        "group_count",
        f"""CASE WHEN group_count > 1 AND within > 0
            THEN {ss_between} / (group_count - 1) / (within / (size - group_count)) END AS f_statistic""",
    )
    p_value = f_upper_tail(
        F.col("f_statistic"),
        F.expr("group_count - 1D"),
        F.expr("double(size - group_count)"),
    )
    return with_significance(test_stats, p_value, alpha)


def with_significance(
    test_stats: DataFrame, p_value: Column, alpha: float = SIGNIFICANCE
) -> DataFrame:
    """Add ``p_value`` and ``reject_null``, which is true when the p-value is strictly below ``alpha``."""
    reject_null = F.coalesce(F.col("p_value") < alpha, F.lit(False))
    return test_stats.withColumn("p_value", p_value).withColumn(
        "reject_null", reject_null
    )


def _cohort_aggregates_sql(flag: str, measure: str, level: int) -> str:
    """Build SQL aggregates for a cohort's size, mean and squared standard error of the mean."""
    value = f"if({flag} = {level}, double({measure}), NULL)"
    squared_std_error = (
        f"if(min({value}) < max({value}), var_samp({value}) / count({value}), 0)"
    )
    return f"count({value}) AS n{level}, avg({value}) AS mean{level}, {squared_std_error} AS noise{level}"


def _rank_correlation(pairs: DataFrame, by: Sequence[str], alpha: float) -> DataFrame:
    """Test the correlation between the zero-centred ``x_rank`` and ``y_rank``, weighted by ``copies``."""
    r_sql = "try_divide(sum(copies * x_rank * y_rank), sqrt(sum(copies * x_rank * x_rank) * sum(copies * y_rank * y_rank)))"
    correlations = pairs.groupBy(*by).agg(
        F.expr("coalesce(sum(copies), 0) AS pair_count"),
        F.expr(f"CASE WHEN sum(copies) > 2 THEN {r_sql} END AS r"),
    )
    return with_significance(correlations, _correlation_p_value(), alpha)


def _correlation_p_value() -> Column:
    t_statistic = F.expr("r * sqrt(try_divide(pair_count - 2, 1 - r * r))")
    return F.when(F.abs("r") >= 1, 0.0).otherwise(
        student_t_two_sided(t_statistic, F.expr("pair_count - 2D"))
    )

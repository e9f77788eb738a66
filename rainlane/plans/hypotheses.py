"""Jobs that test whether weather and holidays affect accident counts and severity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainlane.operators import inference
from rainlane.operators.city_days import CITY_KEYS
from rainlane.operators.summaries import with_day_type
from rainlane.operators.weather import with_weather_flags
from rainlane.plans.inputs import Inputs
from rainlane.workspace import materialize, unique_work_path

# The three main hypotheses: two comparisons of a measure grouped by a flag, and one rank correlation.
COMPARISONS = {
    "rain_count": ("is_rainy", "accident_count"),
    "holiday_severity": ("is_holiday", "average_severity"),
}
CORRELATION_NAME = "precipitation_count"
CORRELATED = ("precipitation", "accident_count")

ADVERSE_FLAGS = ("is_rainy", "is_snowy", "low_visibility")
ADVERSE_MEASURES = ("accident_count", "average_severity")


def hypothesis_test_report(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the panel and run the three main hypothesis tests.

    Welch's t-tests check whether rain affects counts and holidays affect severity. Spearman's test checks
    whether precipitation correlates with counts. All are two-sided at the 5% significance level.
    """
    return run_main_hypothesis_tests(
        Inputs(spark, tables_dir).stored_panel(
            output_dir or unique_work_path(spark, "hypotheses")
        )
    )


def city_hypothesis_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the three main tests per city, so that large cities do not mask effects in small ones.

    Cities with insufficient data are kept with null results. No multiple-testing correction is applied.
    """
    measures = (
        "is_rainy",
        "is_holiday",
        "accident_count",
        "average_severity",
        "precipitation",
    )
    return run_main_hypothesis_tests(
        materialize(Inputs(spark, tables_dir).panel().select(*CITY_KEYS, *measures)),
        per_city=True,
    )


def run_main_hypothesis_tests(panel: DataFrame, per_city: bool = False) -> DataFrame:
    """Run the three main tests on the whole panel or per city, returning one row per test and group."""
    group_cols: Sequence[str] = CITY_KEYS if per_city else ()
    test_names = F.create_map(
        *[
            F.lit(value)
            for name, (flag, _) in COMPARISONS.items()
            for value in (flag, name)
        ]
    )
    welch_df = inference.welch_tests(
        panel, list(COMPARISONS.values()), group_cols
    ).withColumn("test", test_names[F.col("flag")])
    spearman_df = (
        inference.spearman_tests(panel, *CORRELATED, group_cols)
        if group_cols
        else inference.spearman_test(panel, *CORRELATED)
    )
    correlation_df = spearman_df.selectExpr(
        "*",
        f"'{CORRELATION_NAME}' AS test",
        "pair_count AS n1",
        "bigint(NULL) AS n0",
        "r AS statistic",
        "CASE WHEN r IS NOT NULL THEN pair_count - 2D END AS df",
    )
    output_cols = [
        *group_cols,
        "test",
        "n1",
        "n0",
        "statistic",
        "df",
        "p_value",
        "reject_null",
    ]
    return welch_df.select(output_cols).union(correlation_df.select(output_cols))


def adverse_weather_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test whether rain, snow and low visibility affect counts and severity, excluding days with unknown weather."""
    flagged_df = with_weather_flags(
        Inputs(spark, tables_dir).weather_panel(), keep_unknown=True
    )
    return inference.welch_tests(
        flagged_df,
        [(flag, measure) for flag in ADVERSE_FLAGS for measure in ADVERSE_MEASURES],
    )


def rain_mann_whitney_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run a Mann-Whitney U test comparing daily counts on rainy and clear days.

    Daily counts have a long tail, to which this test is less sensitive than a comparison of means.
    """
    return inference.mann_whitney_test(
        Inputs(spark, tables_dir).panel(holidays=False), "accident_count", "is_rainy"
    )


def precipitation_pearson_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run a Pearson correlation test between daily precipitation and accident count."""
    return inference.pearson_test(
        Inputs(spark, tables_dir).panel(holidays=False), *CORRELATED
    )


def day_type_anova(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test whether mean severity differs between weekdays, weekends and holidays."""
    city_days = with_day_type(Inputs(spark, tables_dir).panel(weather=False))
    return inference.anova_test(
        city_days, "average_severity", "day_type"
    ).withColumnRenamed("size", "city_days")

"""Exploratory analysis jobs for the city-day panel."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from rainlane.concurrency import map_concurrently
from rainlane.operators import moments, profiling, summaries
from rainlane.operators.city_days import CITY_DAY_KEYS
from rainlane.operators.demographics import with_weighted_rates
from rainlane.operators.frames import available_columns, union_by_name
from rainlane.operators.splitting import sample_per_cohort
from rainlane.plans.inputs import Inputs
from rainlane.sources.csv_files import store_csv
from rainlane.sources.folders import child
from rainlane.workspace import unique_work_path, with_known_size

# Distribution chart settings: bins per panel measure, and bins and sample size per rainy or clear cohort.
HISTOGRAM_BINS = 30
COHORT_BINS = 10
COHORT_SAMPLE_SIZE = 5000

# Columns included in histograms and correlation tables.
MAIN_MEASURES = (
    "accident_count",
    "average_severity",
    "high_severity_flag",
    "temperature",
    "precipitation",
)
HISTORY_MEASURES = ("accident_count_lag1", "accident_count_7d_ma")
OPTIONAL_MEASURES = ("accidents_per_100k", "snow", "wind_speed", "visibility")
ACCIDENT_MEASURES = ("accident_count", "average_severity", "accidents_per_100k")
CALENDAR_AND_CENSUS_MEASURES = (
    "month",
    "is_weekend",
    "is_holiday",
    "population",
    "density",
    "median_income",
)
RATE_AND_WEATHER_MEASURES = (
    "accident_count",
    "average_severity",
    "accidents_per_100k",
    "temperature",
    "precipitation",
    "snow",
    "wind_speed",
    "visibility",
)


class ReportSection(NamedTuple):
    """A table in the EDA report, defined by its key columns, builder function and required panel columns."""

    key: tuple[str, ...]
    make: Callable[[DataFrame], DataFrame]
    needs: tuple[str, ...] = ()


def _histograms(panel: DataFrame) -> DataFrame:
    return profiling.histograms(
        panel,
        available_columns(panel, (*MAIN_MEASURES, "accidents_per_100k")),
        HISTOGRAM_BINS,
    )


def _correlations(panel: DataFrame) -> DataFrame:
    return moments.correlations(
        panel,
        available_columns(panel, MAIN_MEASURES + HISTORY_MEASURES + OPTIONAL_MEASURES),
    )


def _weekend_holiday_stats(panel: DataFrame) -> DataFrame:
    return summaries.flag_stats(
        panel, available_columns(panel, ("is_weekend", "is_holiday"))
    )


def _rain_box_stats(panel: DataFrame) -> DataFrame:
    return profiling.box_stats(panel, "accident_count", ["is_rainy"]).withColumnRenamed(
        "size", "city_days"
    )


REPORT_SECTIONS = {
    "panel_missingness": ReportSection(("column_name",), profiling.missingness),
    "panel_numeric_profile": ReportSection(("column_name",), profiling.numeric_profile),
    "panel_text_profile": ReportSection(("column_name",), profiling.text_profile),
    "panel_histograms": ReportSection(("column_name", "bin"), _histograms),
    "city_summary": ReportSection(("city", "state"), summaries.city_summary),
    "panel_correlations": ReportSection(("column_x", "column_y"), _correlations),
    "mean_by_month": ReportSection(("month",), summaries.mean_by_month),
    "mean_by_season": ReportSection(("season",), summaries.mean_by_season),
    "weekend_holiday_stats": ReportSection(("segment", "flag"), _weekend_holiday_stats),
    "rain_box_stats": ReportSection(
        ("is_rainy",), _rain_box_stats, needs=("is_rainy",)
    ),
}


def eda_report(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the panel, run the full exploratory analysis on the stored copy and write the ten report tables.

    Each table matches the output of the job with the same name. Returns all their numeric values in long format.
    """
    output_dir = output_dir or unique_work_path(spark, "exploration")
    return explore(Inputs(spark, tables_dir).stored_panel(output_dir), output_dir)


def explore(panel: DataFrame, output_dir: str) -> DataFrame:
    """Write each of ``REPORT_SECTIONS`` as CSV and return its numeric values as (section, item, measure, value) rows."""
    panel = with_known_size(panel)

    def write_section(name: str) -> DataFrame:
        key_cols, build_table, _ = REPORT_SECTIONS[name]
        section_df = store_csv(build_table(panel), child(output_dir, f"{name}.csv"))
        numeric_cols = [
            f.name
            for f in section_df.schema
            if isinstance(f.dataType, NumericType) and f.name not in key_cols
        ]
        labelled_df = section_df.withColumns(
            {"section": F.lit(name), "item": F.concat_ws("|", *key_cols)}
        )
        return profiling.unpivot_columns(
            labelled_df, numeric_cols, ["section", "item"]
        ).withColumnRenamed("column_name", "measure")

    section_names = [
        name
        for name, section in REPORT_SECTIONS.items()
        if set(section.needs) <= set(panel.columns)
    ]
    return union_by_name(
        map_concurrently(panel.sparkSession, write_section, section_names)
    )


def panel_missingness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each panel column's type, non-null count and null rate, highest null rate first."""
    return profiling.missingness(Inputs(spark, tables_dir).panel())


def panel_numeric_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the panel's numeric and date columns with moments and exact quartiles.

    Dates are expressed in days since the Unix epoch, and their standard deviation is not reported.
    """
    return profiling.numeric_profile(Inputs(spark, tables_dir).panel())


def panel_text_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the panel's string columns: non-null count, distinct count and most frequent value."""
    return profiling.text_profile(
        Inputs(spark, tables_dir).panel(weather=False, holidays=False)
    )


def panel_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a histogram with 30 equal-width bins for each of the panel's main measures."""
    return _histograms(Inputs(spark, tables_dir).panel(holidays=False))


def panel_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlate the accident measures with weather, lag and moving-average features.

    Each pair uses the rows where both values are non-null. Correlation is undefined for a constant column.
    """
    return _correlations(Inputs(spark, tables_dir).panel(holidays=False))


def driver_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlate the accident measures and the per-capita rate with every weather reading.

    Each city-day is weighted by the number of census rows matching its city name, as in the panel with demographics.
    """
    return moments.correlations(
        _rates_and_weather(Inputs(spark, tables_dir)),
        RATE_AND_WEATHER_MEASURES,
        "weight",
    )


def calendar_census_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlate the accident measures with month, weekend, holiday, population, density and income.

    Each city-day counts once, joined to the census row with the largest population for its city and state.
    """
    panel = Inputs(spark, tables_dir).full_panel()
    return moments.correlations(panel, ACCIDENT_MEASURES + CALENDAR_AND_CENSUS_MEASURES)


def rate_weather_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the rate per 100,000 residents, snow, wind and visibility with moments and exact quartiles.

    Each city-day counts once, joined to the census row with the largest population for its city and state.
    """
    return profiling.numeric_profile(
        Inputs(spark, tables_dir).full_panel(), OPTIONAL_MEASURES
    )


def skewness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the skewness of the accident and weather measures.

    Each city-day is weighted by the number of census rows matching its city name, as in the panel with demographics.
    """
    return moments.skewness(
        _rates_and_weather(Inputs(spark, tables_dir)),
        RATE_AND_WEATHER_MEASURES,
        "weight",
    )


def city_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank cities by total accidents, with their mean daily count and severity.

    Means are computed over days with at least one accident, with each day weighted equally.
    """
    return summaries.city_summary(Inputs(spark, tables_dir).city_days())


def mean_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the mean daily count for each month of the year."""
    return summaries.mean_by_month(
        Inputs(spark, tables_dir).panel(weather=False, holidays=False)
    )


def mean_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the mean daily count for each season."""
    return summaries.mean_by_season(
        Inputs(spark, tables_dir).panel(weather=False, holidays=False)
    )


def period_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum accident counts per calendar month and per year."""
    return summaries.period_trend(Inputs(spark, tables_dir).city_days())


def weekend_holiday_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare daily counts for weekends vs. weekdays and holidays vs. non-holidays."""
    return _weekend_holiday_stats(Inputs(spark, tables_dir).panel(weather=False))


def day_type_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare counts and severity across weekdays, weekends and holidays."""
    return summaries.day_type_stats(Inputs(spark, tables_dir).panel(weather=False))


def holiday_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare accident counts on each holiday, the day before and the day after with a per-city baseline.

    The baseline is the city's mean for that day of the week outside holiday periods. A ``ratio`` above 1
    means more accidents than expected.
    """
    inputs = Inputs(spark, tables_dir)
    return summaries.holiday_effects(inputs.city_days(), inputs.calendar())


def rain_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute box plot statistics of daily counts for rainy and clear days."""
    return _rain_box_stats(Inputs(spark, tables_dir).panel(holidays=False))


def weather_segment_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare clear, rainy and snowy days within each season.

    Snow takes precedence over rain, and days without a rain reading form a separate segment.
    """
    return summaries.weather_segment_stats(Inputs(spark, tables_dir).weather_panel())


def rain_cohort_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Randomly sample up to 5,000 rainy and 5,000 clear city-days for charts.

    Sampling is without replacement and is deterministic across runs.
    """
    city_days = (
        Inputs(spark, tables_dir)
        .panel(holidays=False)
        .select("is_rainy", *CITY_DAY_KEYS, "accident_count")
    )
    return sample_per_cohort(city_days, "is_rainy", COHORT_SAMPLE_SIZE).select(
        "is_rainy", "draw_no", *city_days.columns[1:]
    )


def rain_cohort_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute ten-bin histograms of daily counts for the rainy and clear cohorts, without sampling."""
    panel = Inputs(spark, tables_dir).panel(holidays=False)
    return profiling.histograms(
        panel, ["accident_count"], COHORT_BINS, by=["is_rainy"]
    ).drop("column_name")


def _rates_and_weather(inputs: Inputs) -> DataFrame:
    return with_weighted_rates(inputs.weather_panel(), inputs.table("demographics"))

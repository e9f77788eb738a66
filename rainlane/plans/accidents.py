"""Jobs that process the raw accident export."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainlane.functions.times import minutes_between, parse_timestamp
from rainlane.functions.values import finite_or_null, nan_to_null
from rainlane.operators import accidents, sketches, summaries
from rainlane.operators.demographics import rank_cities_by_accident_rate
from rainlane.operators.frames import evaluate_once, require_rows
from rainlane.plans.inputs import Inputs
from rainlane.sources.cache import get_or_build_table
from rainlane.sources.folders import child
from rainlane.sources.parquet_files import write_partitioned_by_verdict
from rainlane.workspace import cache_folder, materialize, unique_work_path


def clean_accidents(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return complete accident records for the station cities and analysis years, cached as Parquet.

    A row is complete if it has a valid start time, a city, a state and a severity. The cache is keyed on
    the input files, so it is reused until they change. An incomplete write triggers a rebuild.
    """
    inputs = Inputs(spark, tables_dir)
    cache_path = child(
        output_dir or cache_folder(spark),
        f"clean_accidents-{inputs.version('accidents', 'stations')}",
    )

    def build() -> DataFrame:
        return accidents.clean_accidents(
            inputs.table("accidents"), inputs.table("stations")
        )

    return get_or_build_table(spark, cache_path, accidents.CLEAN_SCHEMA, build)


def accident_subset(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Filter the wide accident CSV to the station cities and the first and last analysis years, cached as CSV.

    The table is first converted to the raw export format used by file-based jobs. Rows with null severity
    are kept. If no rows match, the job fails without caching anything. Later runs read only the cached subset.
    """
    inputs = Inputs(spark, tables_dir)
    return get_or_build_subset(
        lambda: inputs.as_raw_files("accidents").accidents(),
        inputs.table("stations"),
        output_dir or cache_folder(spark),
        inputs.version("accidents", "stations"),
    )


def get_or_build_subset(
    read_export: Callable[[], DataFrame],
    stations: DataFrame,
    cache_dir: str,
    version: str,
    years: Sequence[int] = accidents.ANALYSIS_YEARS,
) -> DataFrame:
    """Return the cached subset for this export version, building it on a cache miss. Fail if no rows match."""

    def build() -> DataFrame:
        subset_df = materialize(
            accidents.filter_accidents_by_years(read_export(), stations, years)
        )
        return require_rows(
            subset_df, "No accident matches the station cities and the listed years"
        )

    cache_path = child(
        cache_dir, "-".join(["accident_subset", *map(str, years), version])
    )
    return get_or_build_table(
        stations.sparkSession, cache_path, accidents.CLEAN_SCHEMA, build, "csv"
    )


def city_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate the full export to one row per city and day.

    No year or station filter is applied. Rows with a null ID contribute to severity but not to the count.
    """
    return Inputs(spark, tables_dir).all_city_days()


def accident_time_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse each accident's timestamps and derive its date parts and hour.

    Rows without a valid start time are dropped. Invalid end times become null; those before the start are kept.
    """
    return accidents.extract_time_parts(Inputs(spark, tables_dir).table("accidents"))


def accident_quarantine(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid and rejected accidents to separate partitions and return the rejected rows with their reasons.

    The reasons are ``start_time``, ``end_time``, ``severity``, ``location`` and ``coordinates``. Both sets
    are written to ``checked_accidents`` with all columns so that rejected rows can be repaired.
    """
    validated_df = accidents.with_rejection_reasons(
        Inputs(spark, tables_dir).table("accidents")
    )
    written_df = write_partitioned_by_verdict(
        validated_df,
        child(output_dir or unique_work_path(spark, "quarantine"), "checked_accidents"),
    )
    coordinates = [
        nan_to_null(F.col(name)).alias(name) for name in ("start_lat", "start_lng")
    ]
    return written_df.filter("verdict = 'rejected'").select(
        "accident_id",
        "start_time",
        "end_time",
        "city",
        "state",
        "severity",
        *coordinates,
        "reasons",
    )


def top_city_accidents(
    spark: SparkSession, tables_dir: str, cities: int = 10
) -> DataFrame:
    """Filter valid accidents to the top cities by accident count.

    Returns all valid rows for those cities, with the city's rank and row count. Ties are broken by ascending name.
    """
    valid_df = accidents.filter_valid_accidents(
        Inputs(spark, tables_dir).table("accidents")
    )
    return accidents.filter_top_cities(valid_df, cities).select(
        "accident_id",
        "start_time",
        "city",
        "state",
        "severity",
        "city_rank",
        "city_rows",
    )


def accident_scope_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the raw accidents dropped by each cleaning rule, and those kept due to a city name collision.

    Each row is counted under the first rule it fails, so the seven outcomes sum to the export's row count.
    """
    inputs = Inputs(spark, tables_dir)
    return accidents.count_filter_outcomes(
        inputs.table("accidents"), inputs.table("stations")
    )


def rush_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the hourly distribution of valid accidents per state for weekdays, weekends and holidays.

    Shares are computed within each state and day type. The peak is the busiest hour, or the earliest if tied.
    """
    inputs = Inputs(spark, tables_dir)
    return summaries.rush_hour_profile(
        accidents.filter_valid_accidents(inputs.table("accidents")), inputs.calendar()
    )


def road_feature_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize accident severity at junctions, signals and crossings in wet and dry weather.

    Each cleaned accident is counted once per non-null road feature.
    """
    inputs = Inputs(spark, tables_dir)
    complete_df = accidents.filter_complete_accidents(inputs.table("accidents"))
    return summaries.road_feature_severity(
        complete_df, inputs.table("stations"), inputs.readings()
    )


def city_rate_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank all cities by accidents per 100,000 residents for each year.

    Uses each city's maximum census population. Cities without a population get a null rate and rank.
    """
    inputs = Inputs(spark, tables_dir)
    return rank_cities_by_accident_rate(
        accidents.filter_accidents_with_location(inputs.table("accidents")),
        inputs.table("demographics"),
    )


def approx_accident_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the non-missing count and approximate distinct count for every column in the export.

    Sketches keep this to one pass and bounded memory, with a standard error under 1%.
    """
    return sketches.approximate_profile(Inputs(spark, tables_dir).table("accidents"))


def approx_accident_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute approximate quartiles of accident coordinates, distance and duration per state.

    Counts and ranges are exact. The quartiles have a relative rank error well under 0.1%.
    """
    measure_exprs = {
        name: finite_or_null(F.col(name))
        for name in ("start_lat", "start_lng", "distance_mi")
    }
    measure_exprs["duration_minutes"] = minutes_between(
        parse_timestamp("start_time"), parse_timestamp("end_time")
    )
    measures_df = evaluate_once(
        Inputs(spark, tables_dir).table("accidents").filter("state IS NOT NULL"),
        **measure_exprs,
    )
    return sketches.approximate_quartiles(
        measures_df, list(measure_exprs), by=["state"]
    )

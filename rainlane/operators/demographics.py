"""Census features and per-capita accident rates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainlane.functions.values import finite_or_null, nan_to_null, rate_per_100k
from rainlane.operators.city_days import CITY_KEYS
from rainlane.operators.joins import (
    skew_left_join,
    join_lookup,
    suffix_conflicting_columns,
)
from rainlane.operators.ranking import with_descending_rank


def with_demographics(
    city_days: DataFrame, demographics: DataFrame, join_keys: Sequence[str] = ("city",)
) -> DataFrame:
    """Left join each city-day to all census rows with its city name, adding the rate if population is available.

    Conflicting census columns get a ``_demo`` suffix. Pass ``join_keys=("city", "state")`` to
    distinguish cities with the same name in different states.
    """
    float_cols = [
        name
        for name, data_type in demographics.dtypes
        if data_type in ("double", "float")
    ]
    census = demographics.withColumns(
        {name: nan_to_null(F.col(name)) for name in float_cols}
    )
    joined = skew_left_join(
        city_days,
        suffix_conflicting_columns(census, city_days, join_keys, "_demo"),
        join_keys,
    )
    return (
        _with_accident_rate(joined, "accident_count")
        if "population" in joined.columns
        else joined
    )


def with_weighted_rates(city_days: DataFrame, demographics: DataFrame) -> DataFrame:
    """Summarize the join fan-out of :func:`with_demographics` as representative rows, each with a ``weight``.

    Each city-day gets at most three rows, however many census rows share its city name. One represents the rows
    with a null rate. The others form a two-point distribution matching the count, mean, variance and skewness
    of the rates, so those statistics and all correlations are exactly the same as over the full join.
    """
    city_stats = (
        demographics.selectExpr("city", "nullif(population, 0) AS population")
        .withColumn("rate", rate_per_100k(F.lit(1), F.col("population")))
        .groupBy("city")
        .agg(
            F.count("rate").alias("known"),
            F.count_if(F.isnull("rate")).alias("unknown"),
            F.expr(
                "if(min(population) = max(population), min(population), NULL) AS only_population"
            ),
            F.avg("rate").alias("mean"),
            F.stddev_pop("rate").alias("deviation"),
            F.exp(F.asinh(F.coalesce(F.skewness("rate"), F.lit(0)) / 2)).alias("lean"),
        )
    )
    weighted_points = city_stats.selectExpr(
        "city",
        """stack(3,
            NULL, NULL, double(unknown),
            only_population, mean + deviation * lean, if(only_population IS NULL, known / (1 + lean * lean), known),
            NULL, mean - deviation / lean, if(only_population IS NULL, known / (1 + 1 / (lean * lean)), 0)
        ) AS (population, rate_per_accident, weight)""",
    )
    accident_count = F.col("accident_count")
    rate = F.coalesce(
        rate_per_100k(accident_count, F.col("population")),
        accident_count * F.col("rate_per_accident"),
    )
    joined = city_days.join(weighted_points.filter("weight > 0"), "city", "left")
    return joined.select(
        *city_days.columns,
        rate.alias("accidents_per_100k"),
        F.expr("coalesce(weight, 1) AS weight")
    )


def with_census_features(city_days: DataFrame, demographics: DataFrame) -> DataFrame:
    """Add ``population``, ``density``, ``median_income`` and the accident rate, or nulls without a positive population.

    Census rows are deduplicated per city by highest population, then density, then median income.
    """
    metrics = F.struct(
        "population",
        *[
            finite_or_null(F.col(name)).alias(name)
            for name in ("density", "median_income")
        ]
    )
    census = (
        demographics.filter("population > 0")
        .groupBy(*CITY_KEYS)
        .agg(F.max(metrics).alias("figures"))
    )
    return _with_accident_rate(
        join_lookup(city_days, census.select(*CITY_KEYS, "figures.*"), CITY_KEYS),
        "accident_count",
    )


def with_largest_population(city_days: DataFrame, demographics: DataFrame) -> DataFrame:
    """Add ``population``, ``density`` and the accident rate, dropping cities without a positive population."""
    return _with_accident_rate(
        city_days.join(deduplicate_city_populations(demographics), list(CITY_KEYS)),
        "accident_count",
    )


def deduplicate_city_populations(demographics: DataFrame) -> DataFrame:
    """Keep the census row with the largest positive population per city and state, breaking ties by highest density."""
    largest = F.max(
        F.struct("population", nan_to_null(F.col("density")).alias("density"))
    ).alias("largest")
    return (
        demographics.filter("population > 0")
        .groupBy(*CITY_KEYS)
        .agg(largest)
        .select(*CITY_KEYS, "largest.*")
    )


def rank_cities_by_accident_rate(
    accidents: DataFrame, demographics: DataFrame
) -> DataFrame:
    """Rank cities within each year by accidents per 100,000 residents, given parsed accidents. Ties share a rank."""
    totals = accidents.groupBy(*CITY_KEYS, F.year("date").alias("year")).agg(
        F.count("accident_id").alias("total_accidents")
    )
    joined = totals.join(
        deduplicate_city_populations(demographics).drop("density"),
        list(CITY_KEYS),
        "left",
    )
    ranked = with_descending_rank(
        _with_accident_rate(joined, "total_accidents"),
        "rate_rank",
        "accidents_per_100k",
        ["year"],
    )
    return ranked.withColumn("rate_rank", F.col("rate_rank").cast("int"))


def _with_accident_rate(df: DataFrame, count_col: str) -> DataFrame:
    return df.withColumn(
        "accidents_per_100k", rate_per_100k(F.col(count_col), F.col("population"))
    )

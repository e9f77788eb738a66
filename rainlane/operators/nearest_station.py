"""Find each city's exact nearest weather station, with no distance limit and without a cross join.

Stations are indexed in a hierarchical grid. At each level the search prunes the cells that cannot
contain a city's nearest station, so each city is compared with a few dozen cells and stations per level.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainlane.functions.geo import great_circle_km, is_valid_coordinate, unit_vector
from rainlane.operators.city_days import CITY_KEYS
from rainlane.operators.joins import join_lookup
from rainlane.operators.weather import (
    STATION_DAY_KEYS,
    deduplicate_daily_weather,
    with_weather,
)
from rainlane.workspace import materialize

# Level n has 4 ** n cells per axis. Cells are 90 degrees wide at level 1 and 15 cm wide at level 14.
MAX_GRID_LEVEL = 14
# The search stops at the first level where no cell has more stations than this.
STATIONS_PER_CELL = 64

_AXES = ("x", "y", "z")


def get_city_coordinates(demographics: DataFrame) -> DataFrame:
    """Return one valid coordinate pair per city and state, choosing the smallest latitude, then longitude."""
    valid_df = demographics.filter(is_valid_coordinate(F.col("lat"), F.col("lng")))
    return (
        valid_df.groupBy(*CITY_KEYS)
        .agg(F.min(F.struct("lat", "lng")).alias("position"))
        .select(*CITY_KEYS, "position.*")
    )


def find_nearest_stations(
    cities: DataFrame, stations: DataFrame, per_cell: int = STATIONS_PER_CELL
) -> DataFrame:
    """Return the nearest ``station`` and its ``distance_km`` for each city from :func:`get_city_coordinates`.

    Ties are broken by the smallest station code.
    """
    valid_stations = stations.filter(is_valid_coordinate(F.col("lat"), F.col("lng")))
    sites = materialize(
        valid_stations.groupBy("lat", "lng").agg(F.min("station").alias("station"))
    )
    depth = _choose_grid_depth(sites, per_cell)
    frontier = _with_unit_vector(cities).withColumn("cell", _cell(0))
    for level in range(1, depth + 1):
        frontier = _expand_frontier(frontier, sites, level)
    indexed_sites = sites.withColumn("cell", _cell(depth)).withColumnsRenamed(
        {"lat": "site_lat", "lng": "site_lng"}
    )
    distance = great_circle_km(
        F.col("lat"), F.col("lng"), F.col("site_lat"), F.col("site_lng")
    )
    return (
        frontier.join(indexed_sites, "cell")
        .groupBy(*CITY_KEYS)
        .agg(F.min(F.struct(distance.alias("distance_km"), "station")).alias("nearest"))
        .select(*CITY_KEYS, "nearest.station", "nearest.distance_km")
    )


def with_nearest_weather(
    city_days: DataFrame,
    demographics: DataFrame,
    stations: DataFrame,
    readings: DataFrame,
) -> DataFrame:
    """Add each city-day's nearest station and that station's first reading of the day, or nulls if unavailable."""
    station_days = city_days.join(
        find_nearest_stations(get_city_coordinates(demographics), stations),
        list(CITY_KEYS),
        "left",
    )
    return with_weather(
        station_days,
        deduplicate_daily_weather(readings, STATION_DAY_KEYS),
        STATION_DAY_KEYS,
    )


def _expand_frontier(frontier: DataFrame, sites: DataFrame, level: int) -> DataFrame:
    """Replace each city's candidate cells with the child cells that may contain its nearest station."""
    extents = [
        F.expr(f"{bound}({axis}) AS {bound}_{axis}")
        for axis in _AXES
        for bound in ("min", "max")
    ]
    bounding_boxes = (
        _with_unit_vector(sites)
        .groupBy(_cell(level - 1).alias("cell"), _cell(level).alias("child"))
        .agg(*extents)
    )
    # Squared Euclidean distances to a cell's station bounding box; chord length preserves great-circle ordering.
    min_dist_sq = " + ".join(
        f"pow(greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0), 2)"
        for axis in _AXES
    )
    max_dist_sq = " + ".join(
        f"pow(greatest({axis} - min_{axis}, max_{axis} - {axis}), 2)" for axis in _AXES
    )
    return (
        join_lookup(frontier, bounding_boxes, ["cell"], "inner")
        .withColumn(
            "reach", F.min(F.expr(max_dist_sq)).over(Window.partitionBy(*CITY_KEYS))
        )
        .filter(f"sqrt({min_dist_sq}) <= sqrt(reach) + 1e-12")
        .withColumn("cell", F.col("child"))
        .select(*frontier.columns)
    )


def _choose_grid_depth(sites: DataFrame, per_cell: int) -> int:
    """Return the first grid level where no cell has more than ``per_cell`` sites."""
    cells = F.posexplode(
        F.array(*[_cell(level) for level in range(MAX_GRID_LEVEL)])
    ).alias("level", "cell")
    overfull_cells = (
        sites.select(cells)
        .groupBy("level", "cell")
        .count()
        .filter(F.col("count") > per_cell)
    )
    return overfull_cells.selectExpr("coalesce(max(level) + 1, 1)").first()[0]


def _cell(level: int) -> Column:
    """Return the ID of the grid cell containing ``lat`` and ``lng``. Scaling by powers of two keeps levels nested."""
    grid_size = 4**level
    row, column = (
        f"least(floor({coord} * {grid_size}), {grid_size - 1})"
        for coord in ("(lat + 90) / 360", "(lng + 180) / 360")
    )
    return F.expr(f"{row} * {grid_size} + {column}")


def _with_unit_vector(df: DataFrame) -> DataFrame:
    return df.withColumns(unit_vector(F.col("lat"), F.col("lng")))

"""Exact k-nearest-neighbour search by Euclidean distance, without comparing all pairs.

The indexed points (sites) are recursively partitioned into cells of bounded size. Each query point (probe)
searches its own cell to get a search radius, then searches only the other cells within that radius: first
the nearest, which tightens the radius, and then the rest. Each cell processes its probes in bounded batches.
"""

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainlane.operators.joins import join_lookup
from rainlane.workspace import materialize, with_known_size

POINTS_PER_CELL = 4096

# An oversized cell is split on its highest-variance axis, at these multiples of the standard deviation from the mean.
_EDGES = "array(double('-inf'), mean - 0.675D * deviation, mean, mean + 0.675D * deviation, double('inf'))"
# Only points that differ just by rounding error can reach this depth; their cell is searched without further splits.
_MAX_LEVELS = 64
_PROBE_COLS = ("cell", "vector", "reach")
_PROBES_PER_BLOCK = 256
_SITES_PER_GROUP = 16
# The first pass over other cells covers those within this fraction of the squared radius.
_NEAR_SHARE = 0.125


def with_nearest_neighbours(
    points: DataFrame, k: int, per_cell: int = POINTS_PER_CELL
) -> DataFrame:
    """Add ``neighbours``, the ids of the ``k`` nearest other points, to rows with an ``id`` and a ``vector``.

    Neighbours are sorted by ascending distance, with ties broken by the smaller id.
    """
    wanted = k + 1
    # Duplicate vectors are interchangeable, so index at most k + 1 of them and query with only one.
    copy_no = (
        F.row_number().over(Window.partitionBy("vector").orderBy("id")).alias("copy_no")
    )
    sites = points.select("id", "vector", copy_no).where(F.col("copy_no") <= wanted)
    sites, levels = _partition_into_cells(sites, max(per_cell, 2 * wanted))
    search = partial(_search, sites=sites, wanted=wanted, per_call=per_cell)
    matches = own_cell_matches = materialize(
        search(sites.where("copy_no = 1").select(*_PROBE_COLS))
    )
    sorted_matches_sql = "sort_array(flatten(collect_list(arrays_zip(distances, ids))))"
    if levels:
        radius_sql = f"least(reach, get(distances, {wanted - 1}))"
        probes = own_cell_matches.selectExpr(
            "cell",
            "vector",
            f"{radius_sql} AS radius",
            f"{radius_sql} * {_NEAR_SHARE} AS near",
        )
        near_probes = probes.selectExpr("*", "near AS reach", "-1D AS visited")
        matches = matches.unionByName(
            materialize(search(_route_probes_to_cells(near_probes, levels)))
        )
        updated_radii = matches.groupBy("vector").agg(
            F.expr(f"get({sorted_matches_sql}.distances, {wanted - 1}) AS shrunk")
        )
        far_probes = probes.join(updated_radii, "vector").selectExpr(
            "*", "least(radius, shrunk) AS reach", "near AS visited"
        )
        matches = matches.unionByName(
            search(_route_probes_to_cells(far_probes, levels))
        )
    nearest_ids = F.expr(f"slice({sorted_matches_sql}.ids, 1, {wanted}) AS nearest")
    neighbour_ids = F.slice(F.array_remove("nearest", F.col("id")), 1, k).alias(
        "neighbours"
    )
    return join_lookup(
        points, matches.groupBy("vector").agg(nearest_ids), ["vector"], "inner"
    ).select(*points.columns, neighbour_ids)


def _partition_into_cells(
    sites: DataFrame, per_cell: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Assign each site a ``cell``, a path of one digit per split, and also return the splits of each level.

    ``reach`` is a squared radius guaranteed to contain enough neighbours, even if the site's own cell has
    too few. By Markov's inequality, half of the parent cell lies within twice the mean squared distance.
    """
    sites = materialize(
        sites.withColumns({"cell": F.lit(""), "reach": F.lit(float("inf"))})
    )
    sq_distance_sql = "aggregate(zip_with(vector, centre, (a, b) -> pow(a - b, 2)), 0D, (total, part) -> total + part)"
    child_index_sql = " + ".join(
        f"int(edges[{index}] <= vector[axis])" for index in (1, 2, 3)
    )
    column_updates = {
        "cell": F.expr(f"concat_ws('', cell, {child_index_sql})"),
        "reach": F.expr(f"least(reach, 2 * ({sq_distance_sql} + spread))"),
    }
    levels = []
    while (
        len(levels) < _MAX_LEVELS
        and not (splits := _compute_splits(sites, per_cell)).isEmpty()
    ):
        levels.append(splits)
        sites = materialize(
            sites.join(splits, "cell", "left")
            .withColumns(column_updates)
            .select(sites.columns)
        )
    return sites, levels


def _compute_splits(sites: DataFrame, max_sites: int) -> DataFrame:
    """Compute the split axis, split edges, centroid and total variance of each cell larger than ``max_sites``."""
    axis_stats = (
        sites.select("cell", F.posexplode("vector").alias("axis", "value"))
        .groupBy("cell", "axis")
        .agg(
            F.count("*").alias("size"),
            F.avg("value").alias("mean"),
            F.stddev_pop("value").alias("deviation"),
        )
        .where(F.col("size") > max_sites)
    )
    cell_stats = axis_stats.groupBy("cell").agg(
        F.expr(f"max(struct(deviation, axis, {_EDGES} AS edges)) AS widest"),
        F.expr("sort_array(collect_list(struct(axis, mean))).mean AS centre"),
        F.expr("sum(deviation * deviation) AS spread"),
    )
    return with_known_size(
        cell_stats.select("cell", "widest.axis", "widest.edges", "centre", "spread")
    )


def _route_probes_to_cells(probes: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Route each probe down the split tree to every other cell that is beyond ``visited`` and within ``reach``."""
    frontier = probes.selectExpr(
        "vector",
        "cell AS home",
        "left(cell, 0) AS cell",
        "reach",
        "array_repeat(0D, size(vector)) AS gaps",
        "0D AS to_cell",
        "visited",
    )
    # An unsplit cell has a null axis, and only get() reliably returns null for a null index.
    axis_exprs = ("get(vector, axis) AS value", "get(gaps, axis) AS old_gap")
    gap_sql = "greatest(get(edges, part) - value, value - get(edges, part + 1), old_gap) AS gap"
    # A split increases the gap along at most one axis, so the squared distance is updated incrementally.
    updated_gaps_sql = (
        "concat(slice(gaps, 1, axis), array(gap), slice(gaps, axis + 2, size(gaps)))"
    )
    column_updates = {
        "cell": F.expr("concat_ws('', cell, part)"),
        "gaps": F.expr(f"if(gap > old_gap, {updated_gaps_sql}, gaps)"),
        "to_cell": F.expr(
            "to_cell + if(gap > old_gap, (gap - old_gap) * (gap + old_gap), 0D)"
        ),
    }
    for splits in levels:
        frontier = (
            frontier.join(splits, "cell", "left")
            .selectExpr(
                "*",
                *axis_exprs,
                "explode_outer(sequence(0, array_size(edges) - 2)) AS part",
            )
            .selectExpr("*", gap_sql)
            .withColumns(column_updates)
            .where("to_cell <= reach * (1 + 1e-9)")
            .select(frontier.columns)
        )
    return materialize(
        frontier.where("cell != home AND to_cell > visited * (1 + 1e-9)").select(
            *_PROBE_COLS
        )
    )


def _in_lanes(
    probes: DataFrame, sites: DataFrame, per_call: int
) -> tuple[DataFrame, DataFrame]:
    """Salt each cell's probes into buckets (``lane``) of about ``per_call`` rows, and replicate its sites to each."""
    bucket_counts = probes.groupBy("cell").agg(
        F.ceil(F.count("*") / per_call).alias("lanes")
    )
    salted_probes = join_lookup(probes, bucket_counts, ["cell"]).selectExpr(
        *_PROBE_COLS, "pmod(xxhash64(vector), lanes) AS lane"
    )
    site_exprs = (
        "cell AS site_cell",
        "id",
        "vector AS vector",
        "explode(sequence(0L, lanes - 1)) AS lane",
    )
    return salted_probes, sites.join(bucket_counts, "cell").selectExpr(*site_exprs)


def _select_candidates(
    scores: np.ndarray, count: int, scale: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices covering each row's ``count`` smallest scores, allowing for rounding error.

    The minima of ``count`` groups are ``count`` values of the row, so only the group minima need ranking.
    """
    group_size = max(min(_SITES_PER_GROUP, scores.shape[1] // (4 * count)), 1)
    num_groups = scores.shape[1] // group_size
    group_minima = (
        scores[:, : group_size * num_groups]
        .reshape(len(scores), group_size, num_groups)
        .min(axis=1)
    )
    threshold = np.partition(group_minima, count - 1, axis=1)[:, count - 1 : count]
    return np.divmod(
        np.flatnonzero(scores <= threshold + 1e-12 * (np.abs(threshold) + scale)),
        scores.shape[1],
    )


def _search(
    probes: DataFrame, sites: DataFrame, wanted: int, per_call: int
) -> DataFrame:
    """Add the ``ids`` and squared ``distances`` of the nearest sites in each probe's cell."""

    def search_cell(probes_pdf: pd.DataFrame, sites_pdf: pd.DataFrame) -> pd.DataFrame:
        if probes_pdf.empty or sites_pdf.empty:
            return pd.DataFrame()
        ids = sites_pdf["id"].to_numpy()
        vectors = np.stack(sites_pdf["vector"])
        count = min(wanted, len(sites_pdf))
        centred = vectors - vectors[0]
        sq_norms = (centred**2).sum(axis=1)
        factors = np.vstack([-2 * centred.T, sq_norms])
        nearest_ids, nearest_distances = [], []
        for batch in np.array_split(
            np.stack(probes_pdf["vector"]), 1 + len(probes_pdf) // _PROBES_PER_BLOCK
        ):
            # Select a superset of the nearest sites with a matrix product, then re-rank by exact distance.
            scores = (
                np.column_stack([batch - vectors[0], np.ones(len(batch))]) @ factors
            )
            probe_idx, site_idx = _select_candidates(scores, count, sq_norms.max())
            distances = ((batch[probe_idx] - vectors[site_idx]) ** 2).sum(axis=1)
            order = np.lexsort((ids[site_idx], distances, probe_idx))
            top_k_idx = order[
                np.searchsorted(probe_idx, np.arange(len(batch)))[:, None]
                + np.arange(count)
            ]
            nearest_ids += list(ids[site_idx[top_k_idx]])
            nearest_distances += list(distances[top_k_idx])
        return probes_pdf.drop(columns="lane").assign(
            ids=nearest_ids, distances=nearest_distances
        )

    schema = "cell string, vector array<double>, reach double, ids array<bigint>, distances array<double>"
    # Cells are small but compute-heavy, so set the partition count explicitly to stop AQE from coalescing by size.
    num_partitions = int(sites.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_probes, replicated_sites = _in_lanes(probes, sites, per_call)
    probe_keys = ("cell", "lane")
    site_keys = ("site_cell", "lane")
    grouped_probes = salted_probes.repartition(num_partitions, *probe_keys).groupBy(
        *probe_keys
    )
    cogrouped = grouped_probes.cogroup(
        replicated_sites.repartition(num_partitions, *site_keys).groupBy(*site_keys)
    )
    return cogrouped.applyInPandas(search_cell, schema)

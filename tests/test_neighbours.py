"""Test the nearest-neighbour search steps whose cost grows with the number of points."""

import numpy as np
import pytest

from rainlane.models import neighbours
from rainlane.operators.frames import create_literal_df
from tests.support import assert_same_rows


@pytest.mark.parametrize(("sites", "most_ranked"), [(6, 6), (50, 25), (4001, 250)])
def test_candidate_selection_keeps_top_k_and_ties_without_full_ranking(
    monkeypatch, sites, most_ranked
):
    approx_distances = (
        np.random.default_rng(sites).integers(-500, 500, size=(40, sites)).astype(float)
    )
    approx_distances[0, -1], approx_distances[1], approx_distances[2] = (
        -900,
        7,
        np.arange(sites),
    )
    ranked_counts = []
    original_partition = np.partition

    def record_ranked_count(values, *args, **kwargs):
        ranked_counts.append(values.shape[1])
        return original_partition(values, *args, **kwargs)

    monkeypatch.setattr(np, "partition", record_ranked_count)
    candidate_mask = np.zeros(approx_distances.shape, bool)
    candidate_mask[neighbours._select_candidates(approx_distances, 6, 1.0)] = True
    assert candidate_mask[approx_distances <= np.sort(approx_distances)[:, 5:6]].all()
    assert max(ranked_counts) <= most_ranked


def test_probe_routing_finds_cells_within_radius_without_interpreted_lambdas(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "materialize", lambda df: df)
    schema = "cell string, axis int, edges array<double>"
    inf = float("inf")
    tree_levels = [
        create_literal_df(spark, [("", 0, [-inf, -9, 3, 20, inf])], schema),
        create_literal_df(spark, [("2", 1, [-inf, -5, 1, 4, inf])], schema),
        create_literal_df(spark, [("22", 0, [-inf, 4, 5, 6, inf])], schema),
    ]
    probe_df = spark.sql(
        "SELECT '1' AS cell, array(0D, 0D) AS vector, 25D AS reach, 9D AS visited"
    )
    routed_df = neighbours._route_probes_to_cells(probe_df, tree_levels)
    assert_same_rows(routed_df.select("cell"), [("220",), ("221",), ("23",)])
    assert "lambdafunction" not in routed_df._jdf.queryExecution().analyzed().toString()

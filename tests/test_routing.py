"""Tests that bitwise routing of rows to tree nodes matches a per-row tree traversal."""

import numpy as np
import pytest

from rainlane.models.routing import TreeRouter


def random_splits(rng, num_trees, depth):
    return [
        tuple(rng.integers(limit, size=(num_trees, 2**level)) for limit in (3, 5))
        for level in range(depth)
    ]


def traverse_tree(bins, splits, tree_id):
    node_ids = np.zeros(bins.shape[1], int)
    for features, thresholds in splits:
        node_ids = 2 * node_ids + (
            bins[features[tree_id, node_ids], np.arange(len(node_ids))]
            > thresholds[tree_id, node_ids]
        )
    return node_ids


@pytest.mark.parametrize(
    ("size", "counted", "depth"), [(1, 1, 0), (9, 4, 1), (1003, 1001, 7)]
)
def test_sampled_row_routing_matches_tree_traversal(size, counted, depth):
    rng = np.random.default_rng(size)
    bins = rng.integers(5, size=(3, size), dtype=np.uint8)
    splits = random_splits(rng, 4, depth)
    router = TreeRouter(bins, splits)
    target_nodes = np.arange(0, 2**depth, 3)
    for tree_id in range(4):
        counts = rng.poisson(1, counted).astype(np.uint8)
        node_ids = traverse_tree(bins, splits, tree_id)[:counted]
        expected = np.flatnonzero((counts > 0) & np.isin(node_ids, target_nodes))
        row_indices, routed_nodes = router.drawn_rows(tree_id, counts, target_nodes)
        assert (row_indices.tolist(), routed_nodes.tolist()) == (
            expected.tolist(),
            node_ids[expected].tolist(),
        )

"""Tests for decoding bootstrap counts from the markers that the sampler emits once per draw."""

import numpy as np
import pytest

from rainlane.models import sampling


@pytest.mark.parametrize(
    ("rows", "trees", "lap"), [(1, 3, 128), (128, 256, 256), (301, 400, 200)]
)
def test_decodes_markers_to_per_tree_counts_across_chunks_and_tiles(rows, trees, lap):
    expected_counts = np.random.default_rng(rows).poisson(1, (rows, trees))
    expected_counts[0, 0], expected_counts[-1, -1] = 2, 0
    markers = (
        np.repeat(np.arange(expected_counts.size), expected_counts.ravel()) % lap
    ).astype(np.uint8)
    counts = sampling._transpose_counts(sampling._count_draws(markers, lap), trees)
    assert counts[:, :rows].tolist() == expected_counts.T.tolist()
    assert not counts[:, rows:].any()
    assert counts.flags.c_contiguous

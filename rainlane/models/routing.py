"""Route a task's binned rows through the levels of a partially trained forest."""

from collections.abc import Sequence

import numpy as np


class TreeRouter:
    """Routes rows to tree nodes. Trees share splits, so each distinct split is evaluated once and cached as a bitmask.

    ``splits`` holds each level's features and cuts, indexed by tree and node.
    """

    def __init__(
        self, bins: np.ndarray, splits: Sequence[tuple[np.ndarray, np.ndarray]]
    ):
        split_keys = [cuts * len(bins) + features for features, cuts in splits]
        distinct_keys = np.unique(np.hstack(split_keys)).tolist() if split_keys else []
        self._goes_right = np.array(
            [
                np.packbits(bins[key % len(bins)] > key // len(bins))
                for key in distinct_keys
            ]
        )
        self._tests = [
            np.searchsorted(distinct_keys, level_keys) for level_keys in split_keys
        ]
        self._root = np.packbits(np.ones((1, bins.shape[1]), bool), axis=1)

    def drawn_rows(
        self, tree: int, sample_counts: np.ndarray, target_nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted indices of a tree's sampled rows in the deepest level's ``target_nodes``, and their nodes."""
        node_masks = self._root
        node_indices = np.zeros(
            len(sample_counts), np.min_scalar_type(2 ** len(self._tests) - 1)
        )
        for split_indices in self._tests:
            right_masks = node_masks & self._goes_right[split_indices[tree]]
            node_indices += node_indices + np.unpackbits(
                np.bitwise_or.reduce(right_masks), count=len(sample_counts)
            )
            node_masks = np.concatenate(
                [node_masks ^ right_masks, right_masks], axis=1
            ).reshape(-1, right_masks.shape[1])
        in_target = np.unpackbits(
            np.bitwise_or.reduce(node_masks[target_nodes]), count=len(sample_counts)
        ).view(bool)
        row_indices = np.flatnonzero(in_target & (sample_counts > 0))
        return row_indices, node_indices.take(row_indices)

"""Bagged binary classification trees, grown level by level from histograms like the regression trees.

Each node samples its own feature subset, so its histogram cannot be derived from its parent's.
"""

from collections.abc import Iterator, Sequence
from dataclasses import fields
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rainlane.models.regression_trees import (
    LEVEL_SCHEMA,
    TreeLevel,
    bootstrap_partitions,
)
from rainlane.models.routing import TreeRouter
from rainlane.models.sampling import FeatureSampler

_HISTOGRAM_SCHEMA = pa.schema(
    {"part": pa.int64(), "tree": pa.int64(), "histogram": pa.binary()}
)
_TREES_PER_BATCH = 32


def grow_classification_trees(
    examples: DataFrame,
    bin_edges: Sequence[np.ndarray],
    class_weights: Sequence[float],
    num_trees: int,
    max_depth: int,
    seed: int,
) -> list[TreeLevel]:
    """Grow each tree by minimising Gini impurity on a bootstrap sample of all examples. Labels must be 0 or 1.

    Each example's weight must equal its class weight. Node statistics are the sample count and per-class weights.
    """
    bagged_df = bootstrap_partitions(examples, bin_edges, num_trees, seed)
    num_bins = np.array([len(edges) + 1 for edges in bin_edges])
    sampler = FeatureSampler(examples.sparkSession, len(bin_edges), seed)
    levels = []
    is_active = np.ones((num_trees, 1), bool)
    impurities = None
    while len(levels) < max_depth and is_active.any():
        features = sampler.next_level(is_active)
        histograms = _build_histograms(bagged_df, num_bins, levels, features)
        splits = (
            _find_best_splits(histograms, num_bins, class_weights, features, impurities)
            .toArrow()
            .sort_by("tree")
        )
        level = TreeLevel(
            *[np.array(splits[field.name].to_pylist()) for field in fields(TreeLevel)]
        )
        impurities = gini(np.moveaxis(level.children, 2, 0))
        is_active = np.repeat(level.gain > 0, 2, axis=1) & (
            abs(impurities) >= np.finfo(float).eps
        )
        impurities[~is_active] = np.nan
        levels.append(level)
    return levels


def gini(stats: np.ndarray) -> np.ndarray:
    """Compute Gini impurity from node statistics along the first axis. Empty nodes have impurity 0."""
    total_weight = stats[1] + stats[2]
    p0, p1 = stats[1:] / np.where(total_weight == 0, 1, total_weight)
    return np.where(total_weight == 0, 0, 1 - p0 * p0 - p1 * p1)


def _build_histograms(
    bagged_df: DataFrame,
    num_bins: np.ndarray,
    levels: Sequence[TreeLevel],
    features: np.ndarray,
) -> DataFrame:
    """Sum bootstrap sample weights by node, sampled feature, bin and class for each partition and tree."""
    bin_dtype = np.min_scalar_type(num_bins.max() - 1)
    cell_dtype = np.min_scalar_type(2 * num_bins.max() - 1)
    splits = [(level.feature, level.cut) for level in levels]
    sizes = (2 * num_bins).tolist()
    nodes = np.arange(
        features.shape[1], dtype=np.min_scalar_type(features.shape[1] - 1)
    )

    def build_histogram(
        tree: int,
        counts: bytes,
        router: TreeRouter,
        cells: list[np.ndarray],
        weights: np.ndarray,
    ) -> bytes:
        sample_counts = np.frombuffer(counts, np.uint8)[: len(weights)]
        rows, node_ids = router.drawn_rows(tree, sample_counts, nodes)
        # Use a stable sort: floating-point rounding of the sums depends on the row order within each node.
        order = node_ids.argsort(kind="stable")
        rows = rows.take(order)
        ends = node_ids.take(order).searchsorted(nodes, "right").tolist()
        sample_weights = sample_counts.take(rows) * weights.take(rows)
        sums = []
        for start, end, node_features in zip([0, *ends], ends, features[tree].tolist()):
            node_rows, node_weights = rows[start:end], sample_weights[start:end]
            sums += [
                np.bincount(
                    cells[feature].take(node_rows), node_weights, sizes[feature]
                )
                for feature in node_features
            ]
        return np.concatenate(sums, dtype=float).tobytes()

    def iter_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, bytes]]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            if row["tree"] is None:
                labels = np.frombuffer(row["labels"]).astype(cell_dtype)
                weights = np.frombuffer(row["weights"])
                bins = np.frombuffer(row["bins"], bin_dtype).reshape(-1, len(labels))
                router = TreeRouter(bins, splits)
                cells = list(2 * bins.astype(cell_dtype) + labels)
            else:
                yield row["part"], row["tree"], build_histogram(
                    row["tree"], row["counts"], router, cells, weights
                )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_histograms(batches), _TREES_PER_BATCH):
            yield pa.record_batch(
                [list(column) for column in zip(*rows)], schema=_HISTOGRAM_SCHEMA
            )

    return bagged_df.mapInArrow(
        aggregate_partition, "part long, tree long, histogram binary"
    )


def _find_best_splits(
    histograms: DataFrame,
    num_bins: np.ndarray,
    class_weights: Sequence[float],
    features: np.ndarray,
    impurities: np.ndarray | None,
) -> DataFrame:
    """Return the best splits as one :class:`TreeLevel` row per tree. Ties go to the first candidate split.

    Below the root, ``impurities`` holds the precomputed node impurities, with NaN for leaves.
    """

    def compute_impurity(stats: np.ndarray) -> np.ndarray:
        p0, p1 = stats[1:] / (stats[1] + stats[2])
        return 1 - p0 * p0 - p1 * p1

    def select_splits(tree: int, stats: np.ndarray) -> dict[str, np.ndarray]:
        feature_bins = num_bins[features[tree]]
        bin_stats = np.zeros((3, *feature_bins.shape, num_bins.max()))
        bin_stats[:, np.arange(num_bins.max()) < feature_bins[..., None]] = stats
        left = bin_stats.cumsum(axis=3)
        right = left[..., -1:] - left
        left_weight = left[1] + left[2]
        right_weight = right[1] + right[2]
        total = left_weight + right_weight
        with np.errstate(divide="ignore", invalid="ignore"):
            if impurities is None:
                parent_gini = compute_impurity(
                    (left + right)[:, :, (feature_bins[0] > 1).argmax(), 0]
                )
            else:
                parent_gini = impurities[tree]
            gains = (
                parent_gini[:, None, None]
                - left_weight / total * compute_impurity(left)
                - right_weight / total * compute_impurity(right)
            )
        is_valid = (left[0] > 0) & (right[0] > 0) & (gains > 0)
        gains = np.where(is_valid, gains, 0).reshape(len(feature_bins), -1)
        node = np.arange(len(feature_bins))
        best = np.where(gains.any(axis=1), gains.argmax(axis=1), feature_bins[:, 0] - 1)
        slot, split_bin = np.divmod(best, num_bins.max())
        children = np.stack(
            [left[:, node, slot, split_bin].T, right[:, node, slot, split_bin].T],
            axis=1,
        ).reshape(-1, 3)
        return {
            "feature": features[tree, node, slot],
            "cut": split_bin,
            "gain": gains[node, best],
            "children": children,
        }

    def find_tree_splits(partials: pa.Table) -> pa.Table:
        tree = partials["tree"][0].as_py()
        # Sum in partition order for determinism: floating-point rounding can change which split is selected.
        ordered = (
            partials["histogram"][index]
            for index in partials["part"].to_numpy().argsort()
        )
        class_sums = sum(
            np.frombuffer(histogram.as_buffer()) for histogram in ordered
        ).reshape(-1, 2)
        stats = np.vstack(
            [np.rint(class_sums / class_weights).sum(axis=1), class_sums.T]
        )
        return pa.table(
            {
                "tree": [tree],
                **{
                    name: [values.tolist()]
                    for name, values in select_splits(tree, stats).items()
                },
            }
        )

    return histograms.groupBy("tree").applyInArrow(
        find_tree_splits, f"tree long, {LEVEL_SCHEMA}"
    )

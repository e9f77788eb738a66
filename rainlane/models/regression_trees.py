"""Bagged regression trees, grown level by level from histograms (PLANET; Panda, Herbach, Basu and Bayardo, 2009).

Each level is one Spark job: tasks aggregate label statistics by tree, node and feature bin, and the histograms are
grouped by tree to select the splits. Only the smaller child of each split is aggregated; its sibling's histogram is
derived by subtraction from the parent's.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainlane.models.examples import FEATURES_COL
from rainlane.models.routing import TreeRouter
from rainlane.models.sampling import bootstrap_counts, sample_without_replacement
from rainlane.workspace import materialize

# Histograms allocate space for every possible node in a level, so only shallow trees are practical.
MAX_DEPTH = 8
# Approximate sample size for computing bin edge quantiles; max_bins squared is used if that is larger.
BINNING_SAMPLE_ROWS = 10_000

LEVEL_SCHEMA = "feature array<long>, cut array<long>, gain array<double>, children array<array<double>>"

_MAX_BUNDLE_CELLS = 256
_HISTOGRAM_SCHEMA = pa.schema(
    {"tree": pa.int64(), "histogram": pa.binary(), "bits": pa.binary()}
)


@dataclass(frozen=True)
class TreeLevel:
    """The nodes at one depth, indexed by tree and node. Node ``n`` has children ``2n`` and ``2n + 1``.

    Rows whose ``feature`` bin is at most ``cut`` go left. A node with zero ``gain`` is a leaf and routes all rows left.
    ``children`` holds each child's sample count and two sums: for regression, of labels and of squared labels.
    """

    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    children: np.ndarray

    def smaller_children(self) -> np.ndarray:
        """Return the index of the child with fewer samples for each node."""
        sample_counts = self.children[..., 0]
        return 2 * np.arange(self.gain.shape[1]) + (
            sample_counts[:, 1::2] < sample_counts[:, ::2]
        )


class _FeatureBundle:
    """A group of features with few enough bin combinations (``cells``) to be aggregated in one pass over the rows."""

    def __init__(self, features: list[int], bins_per_feature: Sequence[int]):
        sizes = [bins_per_feature[feature] for feature in features]
        offsets = np.cumsum([0, *bins_per_feature])
        self.features = features
        self.cells = math.prod(sizes)
        self.strides = np.cumprod([1, *sizes[:-1]])
        self.bins = np.concatenate(
            [np.arange(offsets[feature], offsets[feature + 1]) for feature in features]
        )
        self.bins_of_cells = None
        if len(features) > 1:
            quotients = np.arange(self.cells) // self.strides[:, None]
            one_hot = [
                np.eye(size, dtype=np.int64)[quotient % size]
                for quotient, size in zip(quotients, sizes)
            ]
            self.bins_of_cells = np.hstack(one_hot)

    def by_bin(self, cell_sums: np.ndarray) -> np.ndarray:
        """Aggregate sums by node and cell into sums by node and :attr:`bins`."""
        sums = cell_sums.reshape(-1, self.cells)
        return sums if self.bins_of_cells is None else sums @ self.bins_of_cells


def compute_bin_edges(
    examples: DataFrame, num_examples: int, max_bins: int, seed: int
) -> list[np.ndarray]:
    """Return each feature's candidate split thresholds in ascending order. Example weights must average 1."""
    max_bins = min(max_bins, num_examples)
    fraction = min(max(max_bins**2, BINNING_SAMPLE_ROWS) / num_examples, 1.0)
    sampled_df = sample_without_replacement(
        examples.select(FEATURES_COL, "weight"), fraction, seed
    )
    sample = sampled_df.select(vector_to_array(FEATURES_COL), "weight").toArrow()
    values = (
        sample.column(0).combine_chunks().flatten().to_numpy().reshape(len(sample), -1)
    )
    return [
        _quantile_edges(
            column, sample["weight"].to_numpy(), fraction * num_examples, max_bins
        )
        for column in values.T
    ]


def bootstrap_partitions(
    examples: DataFrame, bin_edges: Sequence[np.ndarray], num_trees: int, seed: int
) -> DataFrame:
    """Pack each partition of the examples into one binned row, followed by a row of bootstrap counts per tree."""
    binned = _bin_examples(examples, bin_edges).unionByName(
        bootstrap_counts(examples, num_trees, seed), allowMissingColumns=True
    )
    partitioned = binned.repartitionById(
        examples.rdd.getNumPartitions(), F.col("part").cast("int")
    )
    # The row with a partition's bins and labels has a null tree, so it sorts before the counts that refer to it.
    return materialize(partitioned.sortWithinPartitions("part", "tree"))


def grow_regression_trees(
    examples: DataFrame,
    bin_edges: Sequence[np.ndarray],
    num_trees: int,
    depth: int,
    seed: int,
) -> list[TreeLevel]:
    """Train each tree to minimize squared error on a bootstrap sample, considering every feature at each split."""
    bagged = bootstrap_partitions(examples, bin_edges, num_trees, seed)
    bins_per_feature = [len(edges) + 1 for edges in bin_edges]
    levels, parent_histograms = [], None
    while len(levels) < depth:
        target_nodes = (
            levels[-1].smaller_children() if levels else np.zeros((num_trees, 1), int)
        )
        histograms = _build_histograms(
            bagged, bins_per_feature, levels, target_nodes
        ).withColumn("of_parents", F.lit(False))
        if levels:
            histograms = histograms.unionByName(
                parent_histograms, allowMissingColumns=True
            )
        splits = _find_best_splits(histograms, bins_per_feature, target_nodes)
        if len(levels) + 1 < depth:
            splits = materialize(splits)
            parent_histograms = splits.select(
                "tree", "histogram", F.lit(True).alias("of_parents")
            )
        field_names = [field.name for field in fields(TreeLevel)]
        best_splits = splits.select("tree", *field_names).toArrow().sort_by("tree")
        levels.append(
            TreeLevel(
                *[np.array(best_splits[name].to_pylist()) for name in field_names]
            )
        )
    return levels


def _quantile_edges(
    sample: np.ndarray, weights: np.ndarray, expected_size: float, max_bins: int
) -> np.ndarray:
    """Return midpoints that split the values into bins of about equal weight, zero-padding to ``expected_size``."""
    values, value_indices = np.unique(sample[sample != 0], return_inverse=True)
    counts = np.bincount(value_indices, weights[sample != 0])
    if (zero_weight := expected_size - counts.sum()) > 1e-6:
        zero_index = np.searchsorted(values, 0)
        values = np.insert(values, zero_index, 0)
        counts = np.insert(counts.astype(float), zero_index, zero_weight)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= max_bins:
        return midpoints
    target = stride = expected_size / max_bins
    edges = []
    cumulative_counts = counts.cumsum().tolist()
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(current_count - target) < abs(next_count - target):
            edges.append(midpoint)
            target += stride
    return np.array(edges)


def _bin_examples(examples: DataFrame, bin_edges: Sequence[np.ndarray]) -> DataFrame:
    """Return one row per partition (``part``) with its packed ``labels``, ``weights`` and feature-major ``bins``."""
    bin_dtype = np.min_scalar_type(max(map(len, bin_edges)))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, labels, weights = [], [], []
        for batch in filter(len, batches):
            partition_id, values = batch["part"][0].as_py(), batch[
                "values"
            ].flatten().to_numpy().reshape(len(batch), -1)
            labels.append(batch["label"].to_numpy(zero_copy_only=False))
            weights.append(batch["weight"].to_numpy())
            if not (np.isfinite(values).all() and np.isfinite(labels[-1]).all()):
                raise ValueError("Features and labels must be finite numbers")
            bins.append(
                np.array(
                    [
                        np.searchsorted(edges, column)
                        for edges, column in zip(bin_edges, values.T)
                    ],
                    bin_dtype,
                )
            )
        if labels:
            columns = {"bins": bins, "labels": labels, "weights": weights}
            packed = {
                name: [np.hstack(chunks).tobytes()] for name, chunks in columns.items()
            }
            yield pa.record_batch({"part": [partition_id], **packed})

    partition_col = F.spark_partition_id().alias("part")
    values_col = vector_to_array(FEATURES_COL).alias("values")
    input_df = examples.select(partition_col, values_col, "label", "weight")
    return input_df.mapInArrow(
        pack_partition, "part long, bins binary, labels binary, weights binary"
    )


def _bundle_features(bins_per_feature: Sequence[int]) -> list[_FeatureBundle]:
    groups = []
    for feature in sorted(
        range(len(bins_per_feature)), key=bins_per_feature.__getitem__
    ):
        if (
            not groups
            or math.prod(bins_per_feature[member] for member in [*groups[-1], feature])
            > _MAX_BUNDLE_CELLS
        ):
            groups.append([])
        groups[-1].append(feature)
    return [_FeatureBundle(group, bins_per_feature) for group in groups]


def _encode_row_stats(
    sample_counts: np.ndarray, labels: np.ndarray
) -> tuple[list[np.ndarray], bytes | None]:
    """Return each row's contribution to the sample count, label sum and squared label sum of its bins.

    Integer statistics are bit-packed into one int64 if their totals fit, so a single pass aggregates all three.
    The second return value holds the bit width of each statistic, or None if they are not packed.
    """
    sample_counts = sample_counts.astype(labels.dtype)
    weighted_labels = sample_counts * labels
    stats = [sample_counts, weighted_labels, weighted_labels * labels]
    if labels.dtype == np.int64:
        bit_widths = bytes(int(stat.sum()).bit_length() for stat in stats)
        if sum(bit_widths) < 64:
            return [
                (stats[2] << bit_widths[1] | weighted_labels) << bit_widths[0]
                | sample_counts
            ], bit_widths
    return [stat.astype(float, copy=False) for stat in stats], None


def _decode_bin_stats(histogram: bytes, bit_widths: bytes | None) -> np.ndarray:
    """Decode a serialized histogram of :func:`_encode_row_stats` values into three sums per bin."""
    if bit_widths is None:
        return np.frombuffer(histogram).reshape(3, -1)
    packed = np.frombuffer(histogram, np.int64)
    widths = np.array(list(bit_widths))[:, None]
    return packed >> (widths.cumsum(axis=0) - widths) & ((1 << widths) - 1)


def _try_cast_to_counts(labels: np.ndarray) -> np.ndarray:
    """Cast labels to int64 if they are counts whose squares sum without overflow; otherwise return them unchanged."""
    return (
        labels.astype(np.int64)
        if np.array_equal(labels, labels.clip(0, 2**16).round())
        else labels
    )


def _build_histograms(
    bagged: DataFrame,
    bins_per_feature: Sequence[int],
    levels: Sequence[TreeLevel],
    target_nodes: np.ndarray,
) -> DataFrame:
    """Sum the :func:`_encode_row_stats` values of ``target_nodes`` by bin, for each partition and tree."""
    bin_dtype = np.min_scalar_type(max(bins_per_feature) - 1)
    bundles = _bundle_features(bins_per_feature)
    cell_dtype = np.min_scalar_type(
        max(bundle.cells for bundle in bundles) * target_nodes.shape[1]
    )
    splits = [(level.feature, level.cut) for level in levels]
    num_nodes = target_nodes.shape[1]

    def build_histogram(bundle_indices: np.ndarray, stats: list[np.ndarray]) -> bytes:
        sums = np.empty((len(stats), num_nodes, sum(bins_per_feature)), stats[0].dtype)
        for bundle, cell_indices in zip(bundles, bundle_indices):
            cell_indices = cell_indices.astype(np.intp)
            for total, stat in zip(sums, stats):
                cell_sums = np.zeros(bundle.cells * num_nodes, stat.dtype)
                np.add.at(cell_sums, cell_indices, stat)
                total[:, bundle.bins] = bundle.by_bin(
                    cell_sums.reshape(-1, num_nodes).T
                )
        return sums.tobytes()

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            if (tree := row["tree"]) is None:
                labels = _try_cast_to_counts(np.frombuffer(row["labels"]))
                bins = np.frombuffer(row["bins"], bin_dtype).reshape(-1, len(labels))
                cell_offsets = np.array(
                    [
                        num_nodes * bundle.strides @ bins[bundle.features]
                        for bundle in bundles
                    ],
                    cell_dtype,
                )
                router = TreeRouter(bins, splits)
            else:
                sample_counts = np.frombuffer(row["counts"], np.uint8)[: len(labels)]
                row_indices, node_indices = router.drawn_rows(
                    tree, sample_counts, target_nodes[tree]
                )
                stats, bit_widths = _encode_row_stats(
                    sample_counts.take(row_indices), labels.take(row_indices)
                )
                bundle_indices = cell_offsets.take(row_indices, axis=1) + (
                    node_indices >> 1
                ).astype(cell_dtype)
                yield pa.record_batch(
                    [[tree], [build_histogram(bundle_indices, stats)], [bit_widths]],
                    schema=_HISTOGRAM_SCHEMA,
                )

    return bagged.mapInArrow(
        aggregate_partition, "tree long, histogram binary, bits binary"
    )


def _find_best_splits(
    histograms: DataFrame, bins_per_feature: Sequence[int], target_nodes: np.ndarray
) -> DataFrame:
    """Return each tree's :class:`TreeLevel` fields and the ``histogram`` of all its nodes. Ties go to the first split."""
    offsets = np.cumsum([0, *bins_per_feature[:-1]])

    def variance(sums: np.ndarray) -> np.ndarray:
        return (sums[2] - sums[1] * sums[1] / sums[0]) / sums[0]

    def select_splits(node_stats: np.ndarray) -> dict[str, np.ndarray]:
        left = np.concatenate(
            [bins.cumsum(axis=2) for bins in np.split(node_stats, offsets[1:], axis=2)],
            axis=2,
        )
        all_left_bin = bins_per_feature[0] - 1
        total = left[:, :, all_left_bin, None]
        right = total - left
        with np.errstate(divide="ignore", invalid="ignore"):
            gains = (
                variance(total)
                - left[0] / total[0] * variance(left)
                - right[0] / total[0] * variance(right)
            )
            is_valid = (
                (left[0] > 0)
                & (right[0] > 0)
                & (gains > 0)
                & (abs(variance(total)) >= np.finfo(float).eps)
            )
        gains = np.where(is_valid, gains, 0)
        node = np.arange(len(gains))
        best = np.where(is_valid.any(axis=1), gains.argmax(axis=1), all_left_bin)
        feature = np.searchsorted(offsets, best, side="right") - 1
        children = np.stack(
            [left[:, node, best].T, right[:, node, best].T], axis=1
        ).reshape(-1, 3)
        return {
            "feature": feature,
            "cut": best - offsets[feature],
            "gain": gains[node, best],
            "children": children,
        }

    def find_tree_splits(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tree = key[0].as_py()
        node_stats = target_stats = np.zeros(
            (3, len(target_nodes[tree]), sum(bins_per_feature))
        )
        parent_stats = None
        for row in (row for batch in batches for row in batch.to_pylist()):
            sums = _decode_bin_stats(row["histogram"], row["bits"]).reshape(
                target_stats.shape
            )
            if row["of_parents"]:
                parent_stats = sums
            else:
                target_stats += sums
        if parent_stats is not None:
            node_stats = np.repeat(parent_stats - target_stats, 2, axis=1)
            node_stats[:, target_nodes[tree]] = target_stats
        best_splits = {
            name: [values.tolist()]
            for name, values in select_splits(node_stats).items()
        }
        yield pa.record_batch(
            {"tree": [tree], **best_splits, "histogram": [node_stats.tobytes()]}
        )

    return histograms.groupBy("tree").applyInArrow(
        find_tree_splits, f"tree long, {LEVEL_SCHEMA}, histogram binary"
    )

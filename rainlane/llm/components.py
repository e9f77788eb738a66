"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainlane.llm.frames import Materializer
from rainlane.operators.joins import join_lookup


def connected_components(
    input_edges_df: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return each non-isolated ``node`` and its ``component``, given edges between ``a`` and ``b``.

    Each iteration labels every node with the minimum-hash node reachable within a batch of edges, then merges
    nodes that share a label. Hashes are reseeded every iteration, so the node count is expected to shrink by a
    constant fraction each time, even on a path graph. A high-degree node shuffles one row per task.
    """
    edges_df = materialize(input_edges_df.select("a", "b").filter("a != b"))
    label_history = []
    while not edges_df.isEmpty():
        step = len(label_history)
        hashed_df = edges_df.selectExpr(
            "a", "b", f"xxhash64(a, {step}) AS a_hash", f"xxhash64(b, {step}) AS b_hash"
        )
        roots_df = hashed_df.mapInArrow(
            _find_roots_per_batch, edges_df.toDF("node", "root").schema
        )
        labels_df = materialize(
            roots_df.groupBy("node").agg(
                F.expr(f"min(struct(xxhash64(root, {step}), root)).root component")
            )
        )
        label_history.append(labels_df)
        edges_df = materialize(
            _relabel_nodes(_relabel_nodes(edges_df, "a", labels_df), "b", labels_df)
            .filter("a != b")
            .distinct()
        )
    components_df = (
        label_history.pop() if label_history else edges_df.toDF("node", "component")
    )
    for labels_df in reversed(label_history):
        components_df = _relabel_nodes(labels_df, "component", components_df)
    return materialize(components_df)


def find_local_roots(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node index reachable from each node through the edges between ``a`` and ``b``."""
    roots = np.arange(num_nodes)
    while len(unmerged_edges := np.flatnonzero(roots[a] != roots[b])):
        a = roots[a[unmerged_edges]]
        b = roots[b[unmerged_edges]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _find_roots_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hash_order = np.argsort(np.append(batch["a_hash"], batch["b_hash"]))
        nodes = (
            pa.concat_arrays([batch["a"], batch["b"]])
            .take(hash_order)
            .dictionary_encode()
        )
        roots = find_local_roots(
            len(nodes.dictionary),
            *nodes.indices.to_numpy()[np.argsort(hash_order)].reshape(2, -1),
        )
        yield pa.record_batch(
            {"node": nodes.dictionary, "root": nodes.dictionary.take(roots)}
        )


def _relabel_nodes(df: DataFrame, col_name: str, labels_df: DataFrame) -> DataFrame:
    joined_df = join_lookup(df, labels_df.toDF(col_name, "new_name"), [col_name])
    return joined_df.withColumn(col_name, F.coalesce("new_name", col_name)).select(
        df.columns
    )

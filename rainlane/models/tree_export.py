"""Export trained trees through MLlib's persistence format, so they score and save like any MLlib forest."""

import json
import time
import uuid
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import SparkSession

from rainlane.models.classification_trees import gini
from rainlane.models.regression_trees import TreeLevel
from rainlane.operators.frames import create_literal_df
from rainlane.sources.folders import child
from rainlane.workspace import unique_work_path

_NODE_SCHEMA = """struct<
    id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint, gain double,
    leftChild int, rightChild int,
    split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"""


def to_regression_forest(
    spark: SparkSession,
    levels: Sequence[TreeLevel],
    bin_edges: Sequence[np.ndarray],
    params: dict,
) -> RandomForestRegressionModel:
    """Convert regression trees to an MLlib model with the given parameters."""
    trees = [
        _build_nodes(tree, levels, bin_edges, _regression_node_stats)
        for tree in range(params["numTrees"])
    ]
    return RandomForestRegressionModel.load(
        _save_forest(spark, "Regression", "variance", trees, params, len(bin_edges))
    )


def to_classification_forest(
    spark: SparkSession,
    levels: Sequence[TreeLevel],
    bin_edges: Sequence[np.ndarray],
    params: dict,
) -> RandomForestClassificationModel:
    """Convert binary classification trees to an MLlib model with the given parameters."""
    trees = [
        _build_nodes(tree, levels, bin_edges, _classification_node_stats, prune=True)
        for tree in range(params["numTrees"])
    ]
    model_path = _save_forest(
        spark, "Classification", "gini", trees, params, len(bin_edges), numClasses=2
    )
    return RandomForestClassificationModel.load(model_path)


def _save_forest(
    spark: SparkSession,
    task: str,
    impurity: str,
    trees: list[list[dict]],
    params: dict,
    num_features: int,
    **extra_metadata: int,
) -> str:
    """Write the trees in MLlib's forest format and return the model path."""

    def build_metadata(class_name: str, param_map: dict, **extra_fields: int) -> str:
        common_fields = {
            "timestamp": int(time.time() * 1000),
            "sparkVersion": spark.version,
            "numFeatures": num_features,
        }
        id_fields = {
            "class": f"org.apache.spark.ml.{task.lower()}.{class_name}",
            "uid": f"{class_name}_{uuid.uuid4().hex[:12]}",
        }
        return json.dumps(
            id_fields
            | common_fields
            | extra_fields
            | {"paramMap": param_map, "defaultParamMap": {"impurity": impurity}}
        )

    model_path = unique_work_path(spark, "forest")
    forest_metadata = build_metadata(
        f"RandomForest{task}Model", params, numTrees=len(trees), **extra_metadata
    )
    create_literal_df(spark, [(forest_metadata,)], "value string").coalesce(
        1
    ).write.text(child(model_path, "metadata"))
    tree_params = {
        name: value
        for name, value in params.items()
        if name not in ("numTrees", "featureSubsetStrategy")
    }
    tree_metadata = [
        (tree, build_metadata(f"DecisionTree{task}Model", tree_params), 1.0)
        for tree in range(len(trees))
    ]
    tree_metadata_df = create_literal_df(
        spark, tree_metadata, "treeID int, metadata string, weights double"
    )
    tree_metadata_df.coalesce(1).write.parquet(child(model_path, "treesMetadata"))
    nodes = [
        (tree, node) for tree, tree_nodes in enumerate(trees) for node in tree_nodes
    ]
    create_literal_df(
        spark, nodes, f"treeID int, nodeData {_NODE_SCHEMA}"
    ).write.parquet(child(model_path, "data"))
    return model_path


def _regression_node_stats(sums: np.ndarray) -> dict:
    count, label_sum, sum_of_squares = sums.tolist()
    return {
        "prediction": label_sum / count if count else 0.0,
        "impurity": (
            (sum_of_squares - label_sum * label_sum / count) / count if count else 0.0
        ),
        "impurityStats": [count, label_sum, sum_of_squares],
    }


def _classification_node_stats(sums: np.ndarray) -> dict:
    return {
        "prediction": float(sums[2] > sums[1]),
        "impurity": float(gini(sums)),
        "impurityStats": sums[1:].tolist(),
    }


def _build_nodes(
    tree: int,
    levels: Sequence[TreeLevel],
    bin_edges: Sequence[np.ndarray],
    node_stats_fn: Callable,
    prune: bool = False,
) -> list[dict]:
    """Return a tree's nodes, numbered in pre-order.

    If ``prune`` is set, sibling leaves with the same prediction are merged.
    """
    nodes = []

    def add_subtree(depth: int, index: int, sums: np.ndarray) -> int:
        node = {
            "id": len(nodes),
            **node_stats_fn(sums),
            "rawCount": int(sums[0]),
            "gain": -1.0,
            "leftChild": -1,
            "rightChild": -1,
            "split": {
                "featureIndex": -1,
                "leftCategoriesOrThreshold": [],
                "numCategories": -1,
            },
        }
        nodes.append(node)
        if depth < len(levels) and (level := levels[depth]).gain[tree, index] > 0:
            left, right = (
                add_subtree(depth + 1, i, level.children[tree, i])
                for i in (2 * index, 2 * index + 1)
            )
            if (
                prune
                and len(nodes) == left + 2
                and nodes[left]["prediction"] == nodes[right]["prediction"]
            ):
                node["prediction"] = nodes[left]["prediction"]
                del nodes[left:]
                return node["id"]
            feature = int(level.feature[tree, index])
            threshold = float(bin_edges[feature][level.cut[tree, index]])
            node["split"] |= {
                "featureIndex": feature,
                "leftCategoriesOrThreshold": [threshold],
            }
            node |= {
                "gain": float(level.gain[tree, index]),
                "leftChild": left,
                "rightChild": right,
            }
        return node["id"]

    add_subtree(0, 0, levels[0].children[tree].sum(axis=0))
    return nodes

"""Tests that histogram-based random forest classifiers match MLlib's, given the same data and seed."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from rainlane.models import classification_trees
from rainlane.models.forests import ForestSettings, fit_forest_classifier
from rainlane.models.serving import score
from rainlane.plans import model_suite, risk_models
from tests.job_runs import SMALL_FOREST
from tests.support import assert_same_rows
from tests.test_models import make_feature_df
from tests.test_regression_trees import get_tree_debug_lines
from tests.test_routing import random_splits, traverse_tree


@pytest.fixture
def both_ways(monkeypatch):
    """Return a helper that runs a job once with MLlib's trainer forced and once with it disabled."""

    def run(job):
        with monkeypatch.context() as patch:
            patch.setattr("rainlane.models.forests.MAX_DEPTH", 0)
            expected = job()
        monkeypatch.delattr("rainlane.models.forests.RandomForestClassifier")
        return job(), expected

    return run


def make_risk_df(spark, size):
    rng = np.random.default_rng(size)
    weekday = rng.integers(7, size=size)
    rain = rng.exponential(size=size) * (rng.random(size) < 0.3)
    x = np.column_stack(
        [
            np.full(size, 2.0),
            weekday,
            weekday > 4,
            rng.normal(size=size),
            rain,
            rain > 0,
        ]
    )
    is_severe = rng.random(size) < 0.1 + weekday / 20 + rain / 3
    is_severe[:2] = False, True
    return make_feature_df(spark, x, is_severe.astype(int))


@pytest.mark.parametrize(
    ("size", "features", "balanced", "settings"),
    [
        (2, 2, True, ForestSettings(trees=30, max_depth=2)),
        (41, 6, True, ForestSettings(trees=301, max_depth=8, seed=-5)),
        (12_000, 6, True, ForestSettings(trees=7, max_depth=5)),
        (1500, 6, False, ForestSettings(trees=3, max_depth=3, max_bins=400)),
    ],
)
def test_histogram_classifier_matches_mllib(
    spark, both_ways, size, features, balanced, settings
):
    df, feature_cols = make_risk_df(spark, size)
    actual, expected = both_ways(
        lambda: fit_forest_classifier(
            df, feature_cols[:features], "y", settings, balanced
        )
    )
    assert get_tree_debug_lines(actual) == get_tree_debug_lines(expected)
    importances = [
        model.stages[1].featureImportances.toArray() for model in (actual, expected)
    ]
    assert importances[0] == pytest.approx(importances[1])
    assert_same_rows(score(actual, df), score(expected, df))


def test_histograms_sum_weights_in_row_order_and_are_emitted_in_few_batches():
    rng = np.random.default_rng(0)
    num_trees = 70
    size = 500
    bins = rng.integers(5, size=(3, size), dtype=np.uint8)
    splits = random_splits(rng, num_trees, 2)
    labels = rng.integers(2, size=size)
    weights = rng.random(size)
    counts = rng.poisson(1, (num_trees, size)).astype(np.uint8)
    features = rng.integers(3, size=(num_trees, 4, 2))
    partition = {
        "bins": bins.tobytes(),
        "labels": labels.astype(float).tobytes(),
        "weights": weights.tobytes(),
    }
    bootstrap_rows = [
        {"part": 0, "tree": tree, "counts": sample.tobytes()}
        for tree, sample in enumerate(counts)
    ]
    batch = pa.RecordBatch.from_pylist(
        [{"part": 0, "tree": None, "counts": None, **partition}, *bootstrap_rows]
    )
    stub_df = SimpleNamespace(mapInArrow=lambda func, schema: list(func([batch])))
    levels = [
        SimpleNamespace(feature=feature, cut=threshold) for feature, threshold in splits
    ]
    batches = classification_trees._build_histograms(
        stub_df, np.full(3, 5), levels, features
    )
    actual = pa.Table.from_batches(batches).to_pydict()
    assert actual["tree"] == list(range(num_trees))
    for tree, histogram in enumerate(actual["histogram"]):
        node_weights = (
            counts[tree]
            * weights
            * (traverse_tree(bins, splits, tree) == np.arange(4)[:, None])
        )
        cell_indices = 2 * bins[features[tree]] + labels
        expected = [
            np.bincount(indices, node_weights[node], 10)
            for node in range(4)
            for indices in cell_indices[node]
        ]
        assert histogram == np.concatenate(expected).tobytes()
    assert len(batches) == 3


def test_supports_multiclass_labels(spark):
    df = spark.range(30).selectExpr("double(id % 3) AS x", "id % 3 AS y")
    assert (
        fit_forest_classifier(df, ["x"], "y", ForestSettings(trees=2, max_depth=2))
        .stages[1]
        .numClasses
        == 3
    )


def test_model_report_matches_mllib_without_fallback(spark, both_ways, odd_tables):
    assert_same_rows(
        *both_ways(
            lambda: model_suite.model_report(spark, odd_tables, forest=SMALL_FOREST)
        )
    )


def test_smote_forest_matches_mllib_without_fallback(spark, both_ways, odd_tables):
    assert_same_rows(
        *both_ways(
            lambda: risk_models.smote_forest_model(
                spark, odd_tables, forest=SMALL_FOREST
            )
        )
    )


def test_full_feature_forest_matches_mllib_without_fallback(
    spark, both_ways, sample_tables
):
    assert_same_rows(
        *both_ways(
            lambda: risk_models.full_feature_forest_model(
                spark, sample_tables, SMALL_FOREST
            )
        )
    )

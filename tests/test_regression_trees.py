"""Tests that histogram-based regression forests match MLlib forests trained with the same data and seed."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rainlane.models import regression_trees
from rainlane.models.examples import prepare_examples
from rainlane.models.forests import ForestSettings, fit_forest_regressor
from rainlane.models.serving import load_model, save_model, score
from rainlane.plans import count_models
from tests.job_runs import SMALL_FOREST
from tests.odd_tables import NAN
from tests.support import assert_same_rows
from tests.test_models import make_feature_df


@pytest.fixture
def both_ways(monkeypatch):
    """Return a helper that runs a job with MLlib's row-by-row trainer, then again with that trainer disabled."""

    def run(job):
        with monkeypatch.context() as patch:
            patch.setattr("rainlane.models.forests.MAX_DEPTH", 0, raising=False)
            expected = job()
        monkeypatch.delattr("rainlane.models.forests.RandomForestRegressor")
        return job(), expected

    return run


def make_count_df(spark, size):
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
    return make_feature_df(spark, x, rng.poisson(1 + weekday + 3 * rain))


def get_tree_debug_lines(model):
    return model.stages[1].toDebugString.splitlines()[1:]


@pytest.mark.parametrize(
    ("size", "settings"),
    [
        (2, ForestSettings(trees=30, max_depth=2)),
        (40, ForestSettings(trees=301, max_depth=8, seed=-5)),
        (12_000, ForestSettings(trees=7, max_depth=4)),
        (1500, ForestSettings(trees=1, max_depth=3, max_bins=400)),
    ],
)
def test_histogram_forest_matches_mllib(spark, both_ways, size, settings):
    df, feature_cols = make_count_df(spark, size)
    actual, expected = both_ways(
        lambda: fit_forest_regressor(df, feature_cols, "y", "guess", settings)
    )
    assert get_tree_debug_lines(actual) == get_tree_debug_lines(expected)
    importances = [
        model.stages[1].featureImportances.toArray() for model in (actual, expected)
    ]
    assert importances[0] == pytest.approx(importances[1])
    assert_same_rows(score(actual, df), score(expected, df))


@pytest.mark.parametrize(
    ("label", "terms"),
    [("id % 9", 1), ("id % 9 - 4", 3), ("id / 4", 3), ("id * 600", 3)],
)
def test_histograms_aggregate_small_counts_in_one_pass_and_other_labels_in_three(
    spark, label, terms
):
    examples = prepare_examples(
        spark.range(100).selectExpr("id % 2 AS x", f"{label} AS y"),
        ["x"],
        "y",
        F.lit(1.0),
        1,
    )
    bootstrap_df = regression_trees.bootstrap_partitions(
        examples, [np.array([0.5])], 1, 42
    )
    [result] = regression_trees._build_histograms(
        bootstrap_df, [2], [], np.zeros((1, 1), int)
    ).collect()
    assert len(result.histogram) == terms * 2 * 8
    partition, tree = bootstrap_df.collect()
    weights = np.frombuffer(tree.counts.ljust(100, b"\0"), np.uint8)[:100]
    expected = [
        np.bincount(
            list(partition.bins), weights * np.frombuffer(partition.labels) ** power
        )
        for power in range(3)
    ]
    assert np.array_equal(
        regression_trees._decode_bin_stats(result.histogram, result.bits), expected
    )


def test_fit_handles_empty_partitions_caused_by_identical_rows(spark):
    df = spark.range(1500).selectExpr("1D AS x", "4D AS y")
    forest = fit_forest_regressor(
        df, ["x"], "y", "guess", ForestSettings(trees=2, max_depth=2)
    )
    assert [line.strip() for line in get_tree_debug_lines(forest)[1::2]] == [
        "Predict: 4.0"
    ] * 2


def test_forest_save_load_round_trip(spark, as_if_large, tmp_path):
    df, feature_cols = make_count_df(spark, 600)
    model = fit_forest_regressor(
        df, feature_cols, "y", "guess", ForestSettings(trees=3, max_depth=2)
    )
    save_model(model, str(tmp_path / "model"))
    loaded_model = load_model(str(tmp_path / "model"))
    assert (
        loaded_model.stages[1].getNumTrees,
        loaded_model.stages[1].getMaxDepth(),
    ) == (3, 2)
    assert_same_rows(score(loaded_model, df), score(model, df))


@pytest.mark.parametrize(("feature", "label"), [(float("inf"), 1.0), (1.0, NAN)])
def test_fit_rejects_non_finite_values(spark, feature, label):
    df, feature_cols = make_feature_df(
        spark, np.array([[0.0], [feature]]), np.array([0.0, label])
    )
    with pytest.raises(Exception, match="must be finite"):
        fit_forest_regressor(df, feature_cols, "y", "guess", ForestSettings(trees=2))


def test_full_feature_forecasts_match_mllib_without_fallback(
    spark, both_ways, sample_tables
):
    assert_same_rows(
        *both_ways(
            lambda: count_models.full_feature_count_models(
                spark, sample_tables, SMALL_FOREST
            )
        )
    )


def test_edge_case_forecasts_match_mllib_without_fallback(spark, both_ways, odd_tables):
    assert_same_rows(
        *both_ways(
            lambda: count_models.forest_count_model(spark, odd_tables, SMALL_FOREST)
        )
    )

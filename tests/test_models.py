"""Test preprocessing, solvers and nearest-neighbour search against reference results on small datasets."""

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from rainlane.models import features
from rainlane.models import neighbours
from rainlane.models.features import fit_preprocessor
from rainlane.models.forests import (
    ForestSettings,
    fit_forest_classifier,
    fit_forest_regressor,
)
from rainlane.models.linear import LinearFit, compute_moments
from rainlane.models.logistic import fit_logistic
from rainlane.models.neighbours import with_nearest_neighbours
from rainlane.models.oversampling import synthetic_rows
from rainlane.models.serving import load_model, save_model, score
from rainlane.operators.frames import create_literal_df
from tests import direct
from tests.odd_tables import NAN
from tests.support import assert_same_rows


def make_feature_df(spark, x, y):
    feature_cols = [f"x{index}" for index in range(x.shape[1])]
    schema = ", ".join(f"{name} double" for name in [*feature_cols, "y", "row"])
    return (
        create_literal_df(
            spark, np.column_stack([x, y, np.arange(len(y))]).tolist(), schema
        ).repartition(3),
        feature_cols,
    )


def test_preprocessor_fits_on_training_data_only(spark):
    schema = "number double, blank double, text string"
    train_rows = [
        (1, None, "b"),
        (2, None, "a"),
        (3, NAN, "b"),
        (10, None, "a"),
        (NAN, None, None),
    ]
    preprocessor = fit_preprocessor(
        create_literal_df(spark, train_rows, schema),
        ["text", "number", "blank", "other"],
    )
    assert_same_rows(
        preprocessor.parameters(spark),
        [
            ("number", "used", 1, 2.5, None, None),
            ("text", "used", 1, None, "a", "a,b"),
            ("blank", "dropped", 5, None, None, None),
            ("other", "absent", None, None, None, None),
        ],
    )
    test_df = create_literal_df(
        spark, [(None, 1, None), (7, 1, "b"), (8, 1, "unseen")], schema
    )
    assert preprocessor.columns == ["number", "text_a", "text_b"]
    transformed_df = preprocessor.apply(test_df).select(preprocessor.columns)
    assert_same_rows(
        transformed_df, [(2.5, 1.0, 0.0), (7.0, 0.0, 1.0), (8.0, 0.0, 0.0)]
    )


def test_save_and_load_preserves_categories_with_special_characters(spark, tmp_path):
    categories = sorted(
        ["", "A", "a", "it's", "back\\", "${spark.master}", "__THIS__", "é\n🌧"]
    )
    df = create_literal_df(
        spark, [(category,) for category in categories], "text string"
    )
    preprocessor = fit_preprocessor(df, ["text"])
    fit = LinearFit(
        0.0, {name: float(index) for index, name in enumerate(preprocessor.columns)}
    )
    path = str(tmp_path / "model")
    save_model(preprocessor.then(fit.regressor("position")), path)
    assert_same_rows(
        score(load_model(path), df).selectExpr("int(position)", "text"),
        enumerate(categories),
    )
    save_model(None, path)
    assert load_model(path) is None


def test_preprocessor_rejects_high_cardinality_columns(spark, monkeypatch):
    monkeypatch.setattr(features, "MAX_CATEGORIES", 5)
    with pytest.raises(ValueError, match="Too many categories"):
        fit_preprocessor(spark.range(10).selectExpr("string(id) AS text"), ["text"])


@pytest.mark.parametrize("size", [1, 4, 300])
def test_linear_solvers_reach_optimum_on_collinear_unscaled_features(spark, size):
    rng = np.random.default_rng(size)
    independent = rng.normal(size=(size, 2))
    population = rng.choice([2e4, 8e6, 3e5], size)
    indicators = np.eye(3)[rng.integers(3, size=size)]
    x = np.column_stack(
        [independent, 3 * independent[:, 0], indicators, np.full(size, 0.1), population]
    )
    y = x @ [2, 0.01, 0, 1, -1, 0, 0, 1e-6] + rng.normal(size=size)
    df, feature_cols = make_feature_df(spark, x, y)
    moments = compute_moments(df, feature_cols, "y")
    assert moments.least_squares().weights == pytest.approx(
        direct.least_squares(x, y), abs=1e-6
    )
    assert moments.ridge().weights == pytest.approx(direct.ridge(x, y), abs=1e-6)
    assert direct.lasso_kkt_violation(x, y, moments.lasso().weights) < 1e-7


def test_lasso_converges_on_highly_skewed_counts(spark):
    rng = np.random.default_rng(4)
    rates = np.where(np.arange(400) < 20, 1e7, 3)
    x = np.column_stack(
        [rng.poisson(rates), rng.poisson(7 * rates) / 7, rng.normal(size=400)]
    )
    y = rng.poisson(rates)
    df, feature_cols = make_feature_df(spark, x, y)
    assert (
        direct.lasso_kkt_violation(
            x, y, compute_moments(df, feature_cols, "y").lasso().weights
        )
        < 1e-4
    )


def test_logistic_regression_converges_on_separable_data(spark):
    x = np.array([[0.0, 100], [1, 100], [2, 100], [50, 100], [60, 100]])
    y = np.array([0, 0, 0, 1, 1])
    df, feature_cols = make_feature_df(spark, x, y)
    fit = fit_logistic(df, feature_cols, "y")
    assert fit.weights == pytest.approx(direct.logistic(x, y), abs=1e-6)
    assert fit_logistic(df.filter("y = 1"), feature_cols, "y") is None


def test_forest_learns_synthetic_signal_regardless_of_partitioning(spark):
    x = np.random.default_rng(0).normal(size=(1200, 3))
    df, feature_cols = make_feature_df(spark, x, np.abs(x[:, 1]) > 1.5)
    train_dfs = df, df.repartition(7)
    forests = [
        fit_forest_classifier(train_df, feature_cols, "y", ForestSettings(trees=10))
        for train_df in train_dfs
    ]
    assert (
        score(forests[0], df)
        .selectExpr("avg(int((probability >= 0.5) = (y = 1)))")
        .first()[0]
        > 0.95
    )
    assert forests[0].stages[-1].featureImportances[1] > 0.8
    assert_same_rows(score(forests[0], df), score(forests[1], df))


def test_forest_scores_in_session_with_observed_metrics(spark):
    spark.range(1).observe(Observation(), F.count("id")).collect()
    df, feature_cols = make_feature_df(
        spark, np.array([[1.0], [2.0]]), np.array([0, 1])
    )
    assert (
        len(
            score(
                fit_forest_classifier(df, feature_cols, "y", ForestSettings(trees=3)),
                df,
            ).collect()
        )
        == 2
    )


def test_forest_trained_on_single_row_predicts_its_label(spark):
    df, feature_cols = make_feature_df(spark, np.array([[1.0]]), np.array([7.0]))
    assert (
        score(
            fit_forest_regressor(
                df, feature_cols, "y", "guess", ForestSettings(trees=10)
            ),
            df,
        )
        .first()
        .guess
        == 7
    )


def test_nearest_neighbours_match_brute_force_with_bounded_group_sizes(
    spark, monkeypatch
):
    group_sizes = []
    original_in_lanes = neighbours._in_lanes

    def record_group_sizes(*args):
        dfs = original_in_lanes(*args)
        group_sizes.extend(
            row["count"]
            for df in dfs
            for row in df.groupBy(df.columns[0], "lane").count().collect()
        )
        return dfs

    monkeypatch.setattr(neighbours, "_in_lanes", record_group_sizes)
    rng = np.random.default_rng(2)
    random_vectors = np.round(rng.normal(size=(400, 4)) * [20, 5, 1, 0], 1)
    vectors = np.vstack(
        [
            random_vectors,
            np.tile(random_vectors[0], (200, 1)),
            [[900, 0, 0, 0], [-900, 3, 0, 0]],
        ]
    )
    points_df = create_literal_df(
        spark, enumerate(vectors.tolist()), "id long, vector array<double>"
    ).repartition(3)
    distances = ((vectors[:, None] - vectors) ** 2).sum(axis=2) + np.diag(
        [np.inf] * len(vectors)
    )
    expected = np.argsort(distances, axis=1, kind="stable")[:, :5].tolist()
    assert_same_rows(
        with_nearest_neighbours(points_df, 5, per_cell=60).select("id", "neighbours"),
        enumerate(expected),
    )
    assert max(group_sizes) <= 80


@pytest.mark.parametrize(
    ("ones", "zeros", "expected"),
    [(2, 9, 7), (9, 3, 6), (1, 9, 0), (4, 4, 0), (0, 3, 0)],
)
def test_oversampling_balances_classes(spark, ones, zeros, expected):
    labels = np.array([1] * ones + [0] * zeros)
    df, feature_cols = make_feature_df(
        spark, np.arange(len(labels), dtype=float)[:, None], labels
    )
    smote_rows = synthetic_rows(df, feature_cols, "y", keys=["row"]).collect()
    assert sorted(row.sample_no for row in smote_rows) == list(range(1, expected + 1))
    assert all(
        row.label == int(ones < zeros) and row.base_row != row.neighbour_row
        for row in smote_rows
    )

"""Tests for data profiling, hypothesis tests and model metrics, using hand-computed expected values."""

import pytest

from rainlane.operators import evaluation, inference, profiling
from rainlane.operators.frames import create_literal_df
from tests.support import assert_same_rows

TOLERANCE = 1e-5


@pytest.fixture
def numbers(spark):
    rows = [(value, 0.1, None, "all") for value in (1, 2, 3, 10, None)]
    return create_literal_df(
        spark, rows, "x int, constant double, blank double, part string"
    )


def make_xy_df(spark, xs, ys):
    return create_literal_df(spark, zip(xs, ys), "x double, y double").repartition(3)


def test_numeric_profile(numbers):
    expected = [
        ("x", 4, 4.0, 4.082483, 1.0, 1.75, 2.5, 4.75, 10.0),
        ("constant", 5, 0.1, 0.0, *[0.1] * 5),
        ("blank", 0, *[None] * 7),
    ]
    assert_same_rows(profiling.numeric_profile(numbers), expected, TOLERANCE)


def test_histogram_keeps_empty_bins_and_widens_range_for_constant_column(numbers):
    bins_df = profiling.histograms(numbers, ["x", "constant", "blank"], 3)
    expected = [("x", 0, 1.0, 4.0, 3), ("x", 1, 4.0, 7.0, 0), ("x", 2, 7.0, 10.0, 1)]
    assert_same_rows(bins_df.filter("column_name = 'x'"), expected)
    assert_same_rows(
        bins_df.filter("column_name != 'x'").select("bin", "value_count"),
        [(0, 0), (1, 5), (2, 0)],
    )


def test_box_plot_stats(numbers):
    assert_same_rows(
        profiling.box_stats(numbers, "x", ["part"]),
        [("all", 4, 1.75, 2.5, 4.75, 1, 3, 1)],
    )


def test_null_grouping_key_forms_its_own_group(numbers):
    assert_same_rows(
        profiling.box_stats(numbers, "x", ["blank"]),
        [(None, 4, 1.75, 2.5, 4.75, 1, 3, 1)],
    )
    assert_same_rows(
        profiling.histograms(numbers, ["x"], 1, ["blank"]),
        [(None, "x", 0, 1.0, 10.0, 4)],
    )


@pytest.mark.parametrize(
    ("ones", "zeros", "expected"),
    [
        ([1, 2, 3, 4], [2, 4, 6, 8, 10], (4, 5, -2.251436, 5.520788, 0.069134, False)),
        ([5, 5, 5], [1, 3], (3, 2, 3.0, 1.0, 0.204833, False)),
        ([0.1] * 7, [0.7] * 11, (7, 11, None, None, None, False)),
        ([1], [2, 3], (1, 2, None, None, None, False)),
        ([], [2, 3], (0, 2, None, None, None, False)),
    ],
)
def test_welch(spark, ones, zeros, expected):
    df = make_xy_df(spark, [1] * len(ones) + [0] * len(zeros), ones + zeros)
    result_df = inference.welch_tests(df, [("x", "y")]).drop(
        "flag", "measure", "mean1", "mean0"
    )
    assert_same_rows(result_df, [expected], TOLERANCE)


@pytest.mark.parametrize(
    ("xs", "ys", "expected"),
    [
        ([1, 2, 3, 4, 5, None], [5, 6, 7, 8, 7, 1], (5, 0.820783, 0.088587, False)),
        ([1, 2, 2, 40], [9, 3, 3, 1], (4, -1.0, 0.0, True)),
        ([1, 2, 3], [4, 4, 4], (3, None, None, False)),
        ([1, 2], [3, 4], (2, None, None, False)),
    ],
)
def test_spearman_grouped_and_ungrouped_results_match(spark, xs, ys, expected):
    df = make_xy_df(spark, xs, ys).selectExpr("*", "'all' AS part")
    assert_same_rows(inference.spearman_test(df, "x", "y"), [expected], TOLERANCE)
    assert_same_rows(
        inference.spearman_tests(df, "x", "y", ["part"]).drop("part"),
        [expected],
        TOLERANCE,
    )


def test_pearson_on_linear_and_constant_data(spark):
    linear_df = make_xy_df(spark, range(30), [2 * x + 1 for x in range(30)])
    assert_same_rows(
        inference.pearson_test(linear_df, "x", "y"), [(30, 1.0, 0.0, True)]
    )
    assert_same_rows(
        inference.pearson_test(make_xy_df(spark, range(30), [0.1] * 30), "x", "y"),
        [(30, None, None, False)],
    )


def test_mann_whitney_with_ties(spark):
    tied_df = make_xy_df(spark, [1, 1, 1, 0, 0, 0], [2, 3, 4, 1, 2, 2])
    assert_same_rows(
        inference.mann_whitney_test(tied_df, "y", "x"),
        [(3, 3, 8.0, 1.391217, 0.164160, False)],
        TOLERANCE,
    )
    all_equal_df = make_xy_df(spark, [1, 0, 0], [5, 5, 5])
    assert_same_rows(
        inference.mann_whitney_test(all_equal_df, "y", "x"),
        [(1, 2, 1.0, None, None, False)],
    )


def test_anova(spark):
    groups = [0, 0, 1, 1, 2, 2]
    result_df = inference.anova_test(
        make_xy_df(spark, groups, [1, 3, 4, 6, 7, 9]), "y", "x"
    )
    assert_same_rows(result_df, [(6, 3, 9.0, 7**-1.5, False)])
    zero_variance_result_df = inference.anova_test(
        make_xy_df(spark, groups, [0.1, 0.1, 0.7, 0.7, 2, 2]), "y", "x"
    )
    assert_same_rows(zero_variance_result_df, [(6, 3, None, None, False)])


def test_classifier_metrics(spark):
    scored_df = make_xy_df(spark, [0, 0, 1, 1, 1], [0.1, 0.4, 0.35, 0.8, None])
    assert_same_rows(
        evaluation.ranking_metrics(scored_df, "x", "y"), [(2, 2, 0.75, 5 / 6)]
    )
    threshold_df = evaluation.best_threshold(scored_df, "x", "y")
    assert_same_rows(threshold_df, [(0.15, 2, 1, 0, 1, 11 / 15)])
    assert_same_rows(
        evaluation.confusion_matrix(threshold_df).drop("threshold"),
        [(0, 0, 1), (0, 1, 1), (1, 0, 0), (1, 1, 2)],
    )
    average_rows = [
        (name, 5 / 6, 0.75, 11 / 15, 4) for name in ("macro avg", "weighted avg")
    ]
    class_rows = [("0", 1.0, 0.5, 2 / 3, 2), ("1", 2 / 3, 1.0, 0.8, 2)]
    assert_same_rows(
        evaluation.classification_report(threshold_df),
        [*class_rows, ("accuracy", None, None, 0.75, 4), *average_rows],
    )


def test_classification_report_omits_absent_class(spark):
    scored_df = make_xy_df(spark, [0, 0], [0.1, 0.2])
    assert_same_rows(
        evaluation.ranking_metrics(scored_df, "x", "y"), [(0, 2, None, 0.0)]
    )
    report_df = evaluation.classification_report(
        evaluation.best_threshold(scored_df, "x", "y")
    )
    entries = ("0", "accuracy", "macro avg", "weighted avg")
    assert_same_rows(
        report_df.select("entry", "f1"), [(entry, 1.0) for entry in entries]
    )


@pytest.mark.parametrize(
    ("actual", "predicted", "expected"),
    [
        ([1, 2, 3, 4], [1, 2, 4, 6], (4, 0.75, 1.25, 1.25**0.5, 0.0)),
        ([2, 2], [2, 2], (2, 0.0, 0.0, 0.0, 1.0)),
        ([2, 2], [1, 3], (2, 1.0, 1.0, 1.0, 0.0)),
        ([2, 5], [1, None], (1, 1.0, 1.0, 1.0, None)),
    ],
)
def test_regression_metrics(spark, actual, predicted, expected):
    assert_same_rows(
        evaluation.regression_metrics(make_xy_df(spark, actual, predicted), "x", "y"),
        [expected],
    )

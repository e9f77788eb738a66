"""Tests that train/test splits and samples are exactly sized, unbiased and independent of partitioning."""

from datetime import date, timedelta

import pytest

from rainlane.operators import ranking
from rainlane.operators.frames import create_literal_df
from rainlane.operators.splitting import (
    sample_per_cohort,
    chronological_split,
    stratified_split,
)
from rainlane.plans import exploration, training_data
from tests.support import assert_same_rows, run_reference_query

KEYS = ["city", "state", "date"]


@pytest.fixture
def days(spark):
    return spark.range(30_000).selectExpr(
        "string(id % 100) AS city",
        "'AA' AS state",
        "date_add('2020-01-01', int(id div 100)) AS date",
        "CASE WHEN id < 3 THEN NULL WHEN id % 10 = 0 THEN 1 ELSE 0 END AS label",
    )


@pytest.mark.parametrize("size", [1, 2, 5, 23])
@pytest.mark.parametrize("max_top_rows", [0, 10])
def test_chronological_split_boundary_can_fall_within_a_date(
    spark, monkeypatch, size, max_top_rows
):
    monkeypatch.setattr(ranking, "MAX_TOP_ROWS", max_top_rows)
    locations = [(city, state) for city in ("B", "a", "é") for state in ("X", "Y")]
    rows = [
        (date(2020, 1, 1) + timedelta(day), *location)
        for day in range(4)
        for location in locations
    ][:size]
    split_df = chronological_split(
        create_literal_df(
            spark, rows[::-1], "date date, city string, state string"
        ).repartition(3)
    )
    assert_same_rows(
        split_df,
        [
            (*row, "train" if i < size * 4 // 5 else "test")
            for i, row in enumerate(rows)
        ],
    )


def test_stratified_split_is_exact_and_deterministic(days, as_if_large):
    split_df = stratified_split(days, "label", share=0.7)
    expected = [(None, 2), (1, 2999 * 7 // 10), (0, 26_998 * 7 // 10)]
    assert_same_rows(
        split_df.filter("split = 'train'").groupBy("label").count(), expected
    )
    assert (
        stratified_split(days.repartition(5), "label", share=0.7)
        .exceptAll(split_df)
        .isEmpty()
    )
    assert (
        not stratified_split(days, "label", share=0.7, seed=1)
        .exceptAll(split_df)
        .isEmpty()
    )


def test_cohort_sample_is_exact_uniform_and_deterministic(days):
    sample_df = sample_per_cohort(days, "label", 5000)
    cohort_sizes_df = sample_df.groupBy("label").agg({"draw_no": "max"})
    assert_same_rows(cohort_sizes_df, [(None, 3), (1, 2999), (0, 5000)])
    assert sample_df.select(KEYS).distinct().count() == 8002
    assert sample_df.filter(
        "label = 0 AND date < date_add('2020-01-01', 100)"
    ).count() == pytest.approx(5000 / 3, abs=150)
    assert_same_rows(sample_per_cohort(days.repartition(5), "label", 5000), sample_df)


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables", "empty_tables"])
def test_split_and_sample_jobs_cover_all_panel_rows(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    panel = run_reference_query("city_day_panel", tables_dir)
    split_df = training_data.stratified_split(spark, tables_dir)
    assert_same_rows(
        split_df.drop("split"), panel[[*KEYS, "high_severity_flag"]].values.tolist()
    )
    expected_train_counts = (
        panel["high_severity_flag"].value_counts() * 4 // 5
    ).items()
    assert_same_rows(
        split_df.filter("split = 'train'").groupBy("high_severity_flag").count(),
        expected_train_counts,
    )
    sample_df = exploration.rain_cohort_sample(spark, tables_dir).drop("draw_no")
    assert_same_rows(sample_df, panel[sample_df.columns].values.tolist())

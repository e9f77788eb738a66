"""Test that approximate results stay within their stated error bounds of the exact results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rainlane.operators import evaluation
from rainlane.plans.accidents import approx_accident_profile, approx_accident_quartiles
from rainlane.plans.forecasts import approx_monthly_auc
from tests.support import compute_roc_auc, run_reference_query


@pytest.fixture(params=["sample_tables", "odd_tables", "empty_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_within_tolerance(spark, tables):
    accidents = pd.read_parquet(f"{tables}/accidents.parquet")
    rows = approx_accident_profile(spark, tables).collect()
    assert [row.column_name for row in rows] == list(accidents)
    for name, row_count, non_null_count, distinct_count in rows:
        assert (row_count, non_null_count) == (len(accidents), accidents[name].count())
        assert distinct_count == pytest.approx(accidents[name].nunique(), rel=0.03)


def test_approx_quartiles_within_tolerance(spark, tables):
    accidents = pd.read_parquet(f"{tables}/accidents.parquet")
    microseconds = (
        run_reference_query("valid_times", tables)
        .set_index("text")["time"]
        .astype("int64")
        .astype("Int64")
    )
    start, end = (
        microseconds.reindex(accidents[name]).array
        for name in ("start_time", "end_time")
    )
    accidents["duration_minutes"] = (
        (end - start).to_numpy(float, na_value=np.nan) / 1e6 / 60
    )
    unpivoted = accidents.melt(
        "state", ["start_lat", "start_lng", "distance_mi", "duration_minutes"]
    )
    groups = dict(
        list(
            unpivoted[np.isfinite(unpivoted["value"])].groupby(["state", "variable"])[
                "value"
            ]
        )
    )
    rows = approx_accident_quartiles(spark, tables).collect()
    assert sorted(row[:2] for row in rows) == sorted(groups)
    for row in rows:
        values = groups[row[:2]]
        assert (row.value_count, row.min, row.max) == pytest.approx(
            (len(values), values.min(), values.max())
        )
        for quantile, estimate in zip((0.25, 0.5, 0.75), (row.q1, row.median, row.q3)):
            assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def test_approx_monthly_auc_within_tolerance(spark, tables):
    outcomes = run_reference_query("forecast_outcomes", tables).dropna(
        subset="risk_score"
    )
    groups = dict(
        list(
            outcomes.groupby(
                ["model_name", outcomes["date"].map(lambda day: day.replace(day=1))]
            )
        )
    )
    rows = approx_monthly_auc(spark, tables).collect()
    assert sorted(row[:2] for row in rows) == sorted(groups)
    for row in rows:
        labels = groups[row[:2]]["label"]
        scores = groups[row[:2]]["risk_score"]
        assert (row.positives, row.negatives) == (labels.sum(), (1 - labels).sum())
        expected_auc = (
            pytest.approx(compute_roc_auc(labels, scores), abs=0.005)
            if labels.nunique() == 2
            else None
        )
        assert row.roc_auc_estimate == expected_auc


def test_approx_auc_handles_many_tightly_clustered_scores(spark):
    label = (F.col("id") % 3 == 0).cast("int")
    score = 7 + 1e-9 * (F.randn(1) + label)
    scored_df = spark.range(100_000).withColumns(
        {"model": F.lit("m"), "label": label, "score": score}
    )
    exact = evaluation.ranking_metrics(scored_df, "label", "score").first().roc_auc
    estimate = (
        evaluation.approximate_roc_auc(scored_df, "label", "score", ["model"])
        .first()
        .roc_auc_estimate
    )
    assert estimate == pytest.approx(exact, abs=0.005)

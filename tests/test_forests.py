"""Test random forests with default settings, the full feature set and different levels of parallelism."""

from pyspark import SparkContext

from rainlane.models.forests import ForestSettings
from rainlane.plans import count_models, model_suite, risk_models
from tests.job_runs import SMALL_FOREST
from tests.support import (
    assert_same_rows,
    configured,
    compute_roc_auc,
    run_reference_query,
)


def compute_baseline_mae(tables_dir: str) -> float:
    counts = run_reference_query("split_panel", tables_dir).groupby("split")[
        "accident_count"
    ]
    return (counts.get_group("test") - counts.mean()["train"]).abs().mean()


def test_default_forests_perform_comparably_to_baselines(spark, sample_tables):
    assert ForestSettings().trees == 400
    report = {
        row.model: row
        for row in model_suite.model_report(spark, sample_tables).collect()
    }
    logistic_auc = report["logistic_risk_model"].roc_auc
    assert report["forest_risk_model"].roc_auc >= logistic_auc - 0.12
    assert (
        risk_models.smote_forest_model(spark, sample_tables).first().roc_auc
        >= logistic_auc - 0.15
    )
    assert report["forest_count_model"].mae < compute_baseline_mae(sample_tables)


def test_full_feature_models_outperform_naive_baselines(spark, sample_tables):
    risks = risk_models.full_feature_forest_model(
        spark, sample_tables, SMALL_FOREST
    ).toPandas()
    assert compute_roc_auc(risks["high_severity_flag"], risks["probability"]) > 0.6
    counts = count_models.full_feature_count_models(
        spark, sample_tables, SMALL_FOREST
    ).toPandas()
    errors = (
        (counts["accident_count"] - counts["predicted_count"])
        .abs()
        .groupby(counts["model"])
    )
    assert errors.size().to_dict() == {"forest": len(risks), "linear": len(risks)}
    assert errors.mean().max() < compute_baseline_mae(sample_tables)


def test_forest_predictions_are_independent_of_parallelism(
    spark, sample_tables, monkeypatch
):
    monkeypatch.setattr("rainlane.models.forests.MIN_ROWS_PER_TASK", 200)
    results = []
    for cores in (2, 4):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        with configured(spark, {"spark.sql.shuffle.partitions": str(cores)}):
            results.append(
                count_models.forest_count_model(
                    spark, sample_tables, SMALL_FOREST
                ).collect()
            )
    assert_same_rows(*results)

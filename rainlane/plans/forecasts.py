"""Jobs that evaluate stored forecasts against actual outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainlane.operators import evaluation, profiling
from rainlane.plans.inputs import Inputs

MODEL_KEYS = ("model_name",)
RESIDUAL_BINS = 30


def forecast_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join stored forecasts to actual outcomes and compute residuals.

    Forecasts apply only to days with accidents, so those for other days are dropped. Reissued forecasts
    are not deduplicated.
    """
    inputs = Inputs(spark, tables_dir)
    return evaluation.forecast_outcomes(
        inputs.table("risk_forecasts"), inputs.all_city_days()
    )


def forecast_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC for predicting high-severity days."""
    return _ranking_metrics(spark, tables_dir).drop("average_precision")


def forecast_average_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each model's average precision."""
    return _ranking_metrics(spark, tables_dir).selectExpr(
        *MODEL_KEYS,
        "positives + negatives AS scored_rows",
        "positives",
        "average_precision"
    )


def forecast_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate 19 decision thresholds per model and flag the one with the best macro F1.

    A day is classified as high-risk when its score is at or above the threshold. Ties go to the lowest threshold.
    """
    return evaluation.threshold_sweep(
        forecast_outcomes(spark, tables_dir), "label", "risk_score", MODEL_KEYS
    )


def forecast_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each model's confusion matrix at its best threshold."""
    return evaluation.confusion_matrix(_best_thresholds(spark, tables_dir), MODEL_KEYS)


def forecast_classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each model's per-class and average precision, recall and F1 at its best threshold."""
    return evaluation.classification_report(
        _best_thresholds(spark, tables_dir), MODEL_KEYS
    )


def forecast_regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute regression metrics for each model's predicted daily counts."""
    outcomes = forecast_outcomes(spark, tables_dir)
    return evaluation.regression_metrics(
        outcomes, "accident_count", "predicted_count", MODEL_KEYS
    )


def forecast_residual_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each model's residual histogram with 30 equal-width bins.

    This reveals bias and heavy tails that a mean error does not show.
    """
    outcomes = forecast_outcomes(spark, tables_dir)
    return profiling.histograms(outcomes, ["residual"], RESIDUAL_BINS, MODEL_KEYS).drop(
        "column_name"
    )


def forecast_threshold_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate each year's best threshold on the following year, since in-sample metrics are optimistically biased."""
    outcomes = forecast_outcomes(spark, tables_dir).withColumn("year", F.year("date"))
    return evaluation.evaluate_threshold_holdout(
        outcomes, "label", "risk_score", MODEL_KEYS, period="year"
    )


def approx_monthly_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute approximate ROC AUC per model and month for low-cost monitoring of ranking quality."""
    outcomes = forecast_outcomes(spark, tables_dir).withColumn(
        "month_start", F.trunc("date", "month")
    )
    return evaluation.approximate_roc_auc(
        outcomes, "label", "risk_score", [*MODEL_KEYS, "month_start"]
    )


def _ranking_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.ranking_metrics(
        forecast_outcomes(spark, tables_dir), "label", "risk_score", MODEL_KEYS
    )


def _best_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.best_threshold(
        forecast_outcomes(spark, tables_dir), "label", "risk_score", MODEL_KEYS
    )

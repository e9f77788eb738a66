"""Jobs that train several models on one split, publish their results and save them."""

from collections.abc import Callable
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rainlane.concurrency import map_concurrently
from rainlane.models.experiment import (
    COUNT_LABEL,
    OUTPUT_COLS,
    RISK_LABEL,
    Experiment,
    score_or_null,
)
from rainlane.models.forests import ForestSettings, feature_importances
from rainlane.models.serving import load_model, save_model
from rainlane.operators import evaluation
from rainlane.operators.city_days import CITY_DAY_KEYS
from rainlane.operators.frames import create_literal_df
from rainlane.plans.inputs import Inputs
from rainlane.plans.risk_models import DEFAULT_THRESHOLD
from rainlane.sources.csv_files import write_csv
from rainlane.sources.folders import child
from rainlane.sources.parquet_files import store_parquet
from rainlane.workspace import materialize, unique_work_path

LOGISTIC = "logistic_risk_model"
RISK_FOREST = "forest_risk_model"
LINEAR = "linear_count_model"
COUNT_FOREST = "forest_count_model"

REPORT_SCHEMA = """
    model string, train_rows bigint, test_rows bigint,
    roc_auc double, average_precision double, best_threshold double, macro_f1 double,
    mae double, mse double, rmse double, r2 double"""


def model_report(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Store the panel, then train, evaluate and save two risk models and two count models on the stored copy.

    See :func:`train_and_publish` for the outputs. A model that cannot be fitted has null metrics.
    """
    output_dir = output_dir or unique_work_path(spark, "models")
    return train_and_publish(
        Inputs(spark, tables_dir).stored_panel(output_dir), output_dir, forest
    )


def train_and_publish(
    panel: DataFrame, output_dir: str, forest: ForestSettings = ForestSettings()
) -> DataFrame:
    """Fit the four models concurrently and return one row of test metrics for each.

    Each model's directory contains the saved ``model`` and its ``test_predictions``. Classifiers also get
    a classification report and confusion matrix, and the risk forest gets feature importances. Metrics
    are computed from the stored predictions.
    """
    spark = panel.sparkSession
    experiment = Experiment.by_time(panel)
    row_counts = dict(experiment.rows.groupBy("split").count().collect())
    model_specs: dict[str, tuple[str, Callable[[], PipelineModel | None]]] = {
        LOGISTIC: (RISK_LABEL, experiment.logistic_model),
        RISK_FOREST: (RISK_LABEL, partial(experiment.risk_forest, forest)),
        LINEAR: (COUNT_LABEL, experiment.linear_model),
        COUNT_FOREST: (COUNT_LABEL, partial(experiment.count_forest, forest)),
    }
    schema = StructType.fromDDL(REPORT_SCHEMA)

    def fit_and_publish_model(name: str) -> list:
        label, fit = model_specs[name]
        model, model_dir = fit(), child(output_dir, name)
        save_model(model, model_path(output_dir, name))
        predictions = store_parquet(
            experiment.test_predictions(model, label),
            child(model_dir, "test_predictions"),
        )
        if name == RISK_FOREST:
            write_csv(
                feature_importances(spark, model),
                child(model_dir, "feature_importances.csv"),
            )
        metrics = (
            _evaluate_classifier(predictions, model_dir)
            if label == RISK_LABEL
            else _evaluate_regressor(predictions)
        )
        report_row = {
            "model": name,
            "train_rows": row_counts.get("train", 0),
            "test_rows": row_counts.get("test", 0),
            **metrics,
        }
        return [report_row.get(column) for column in schema.names]

    return create_literal_df(
        spark, map_concurrently(spark, fit_and_publish_model, model_specs), schema
    )


def saved_model_scoring(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the logistic and least-squares models, reload them and score the whole panel.

    Saved models include their imputation values and categories, so the panel needs no preprocessing.
    """
    output_dir = output_dir or unique_work_path(spark, "models")
    experiment = Experiment.by_time(Inputs(spark, tables_dir).panel())
    fit_functions = {
        LOGISTIC: experiment.logistic_model,
        LINEAR: experiment.linear_model,
    }
    map_concurrently(
        spark,
        lambda name: save_model(fit_functions[name](), model_path(output_dir, name)),
        fit_functions,
    )
    return score_with_saved_models(experiment.rows, output_dir)


def score_with_saved_models(
    df: DataFrame,
    models_dir: str,
    risk_model_name: str = LOGISTIC,
    count_model_name: str = LINEAR,
) -> DataFrame:
    """Score city-days from unimputed features using a saved risk model and a saved count model."""
    risk_model, count_model = map_concurrently(
        df.sparkSession,
        lambda name: load_model(model_path(models_dir, name)),
        (risk_model_name, count_model_name),
    )
    scored_df = score_or_null(
        count_model, score_or_null(risk_model, df, RISK_LABEL), COUNT_LABEL
    )
    high_risk = (
        (F.col("probability") >= DEFAULT_THRESHOLD).cast("int").alias("high_risk")
    )
    return scored_df.select(*CITY_DAY_KEYS, "probability", high_risk, "predicted_count")


def model_path(models_dir: str, name: str) -> str:
    """Return the path where the named model is saved."""
    return child(models_dir, name, "model")


def _evaluate_classifier(predictions: DataFrame, model_dir: str) -> dict:
    best_threshold_df = materialize(
        evaluation.best_threshold(predictions, RISK_LABEL, OUTPUT_COLS[RISK_LABEL])
    )
    write_csv(
        evaluation.classification_report(best_threshold_df),
        child(model_dir, "classification_report.csv"),
    )
    write_csv(
        evaluation.confusion_matrix(best_threshold_df),
        child(model_dir, "confusion_matrix.csv"),
    )
    threshold_row = best_threshold_df.selectExpr(
        "threshold AS best_threshold", "macro_f1"
    ).first()
    if threshold_row is None:
        return {}
    return (
        evaluation.ranking_metrics(predictions, RISK_LABEL, OUTPUT_COLS[RISK_LABEL])
        .first()
        .asDict()
        | threshold_row.asDict()
    )


def _evaluate_regressor(predictions: DataFrame) -> dict:
    return (
        evaluation.regression_metrics(
            predictions, COUNT_LABEL, OUTPUT_COLS[COUNT_LABEL]
        )
        .first()
        .asDict()
    )

"""Jobs that predict whether a city-day will have a severe accident."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainlane.models.experiment import RISK_LABEL, Experiment
from rainlane.models.features import ALL_FEATURES
from rainlane.models.forests import ForestSettings, feature_importances
from rainlane.operators import evaluation
from rainlane.operators.frames import create_literal_df
from rainlane.plans.inputs import Inputs
from rainlane.sources.folders import child
from rainlane.sources.parquet_files import store_parquet
from rainlane.workspace import unique_work_path

# Minimum probability for classifying a day as high-risk when no threshold has been tuned.
DEFAULT_THRESHOLD = 0.5


def logistic_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict high-severity city-days with a class-balanced logistic regression.

    Trains on the earliest 80% of the panel and returns a probability for each remaining row. The result is
    empty if either class is missing from the training set.
    """
    experiment = Experiment.by_time(Inputs(spark, tables_dir).panel())
    return experiment.test_predictions(experiment.logistic_model(), RISK_LABEL)


def logistic_risk_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the logistic regression coefficient and odds ratio for each feature.

    Coefficients are per unit of the unscaled feature, such as a degree or an inch.
    """
    fit = Experiment.by_time(Inputs(spark, tables_dir).panel()).logistic_fit()
    terms = {"intercept": fit.intercept, **fit.coefficients} if fit else {}
    coefficients_df = create_literal_df(
        spark, terms.items(), "feature string, coefficient double"
    )
    return coefficients_df.withColumn("odds_ratio", F.exp("coefficient"))


def full_feature_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict high-severity city-days with logistic regression, adding snow, visibility, wind and census features."""
    experiment = Experiment.by_time(
        Inputs(spark, tables_dir).full_panel(), ALL_FEATURES
    )
    return experiment.test_predictions(experiment.logistic_model(), RISK_LABEL)


def full_feature_forest_model(
    spark: SparkSession, tables_dir: str, forest: ForestSettings = ForestSettings()
) -> DataFrame:
    """Predict high-severity city-days with a random forest, adding snow, visibility, wind and census features."""
    experiment = Experiment.by_time(
        Inputs(spark, tables_dir).full_panel(), ALL_FEATURES
    )
    return experiment.test_predictions(experiment.risk_forest(forest), RISK_LABEL)


def forest_risk_model(
    spark: SparkSession, tables_dir: str, forest: ForestSettings = ForestSettings()
) -> DataFrame:
    """Predict high-severity city-days with a class-balanced random forest.

    Uses the same train/test split and output schema as :func:`logistic_risk_model`.
    """
    experiment = Experiment.by_time(Inputs(spark, tables_dir).panel())
    return experiment.test_predictions(experiment.risk_forest(forest), RISK_LABEL)


def forest_feature_importances(
    spark: SparkSession, tables_dir: str, forest: ForestSettings = ForestSettings()
) -> DataFrame:
    """Rank features by their importance in the random forest risk model."""
    return feature_importances(
        spark, Experiment.by_time(Inputs(spark, tables_dir).panel()).risk_forest(forest)
    )


def smote_forest_model(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Evaluate a random forest on a stratified split, balancing the training set with SMOTE.

    Returns a single row with dataset sizes and test metrics at a threshold of 0.5. The test set is not
    oversampled, and its predictions are written to ``test_predictions``.
    """
    experiment = Experiment.at_random(Inputs(spark, tables_dir).panel())
    train_df = experiment.oversampled_train()
    predictions_df = store_parquet(
        experiment.test_predictions(
            experiment.unweighted_risk_forest(train_df, forest), RISK_LABEL
        ),
        child(
            output_dir or unique_work_path(spark, "oversampled-forest"),
            "test_predictions",
        ),
    )
    original_count, synthetic_count = train_df.agg(
        F.count_if(F.isnull("sample_no")), F.count("sample_no")
    ).first()
    roc_auc = (
        evaluation.ranking_metrics(predictions_df, RISK_LABEL, "probability")
        .first()
        .roc_auc
    )
    confusion_df = evaluation.best_threshold(
        predictions_df, RISK_LABEL, "probability", thresholds=[DEFAULT_THRESHOLD]
    )
    return evaluation.with_positive_class_metrics(confusion_df).select(
        F.lit(original_count).cast("long").alias("train_rows"),
        F.lit(synthetic_count).cast("long").alias("synthetic_rows"),
        F.expr("tp + fp + fn + tn AS test_rows"),
        F.expr("tp + fn AS test_positives"),
        *("tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1"),
        F.lit(roc_auc).cast("double").alias("roc_auc"),
    )

"""Jobs that forecast daily accident counts per city."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainlane.concurrency import map_concurrently
from rainlane.models.experiment import COUNT_LABEL, Experiment, select_labelled_rows
from rainlane.models.features import ALL_FEATURES
from rainlane.models.forests import ForestSettings
from rainlane.models.linear import (
    LinearFit,
    Moments,
    compute_moments,
    fit_ridge_per_group,
    with_group_prediction,
)
from rainlane.models.serving import score
from rainlane.operators.city_days import CITY_KEYS, CITY_DAY_KEYS
from rainlane.operators.demographics import with_largest_population
from rainlane.operators.evaluation import with_residual
from rainlane.operators.frames import create_literal_df, union_by_name
from rainlane.plans.inputs import Inputs
from rainlane.workspace import materialize

RATE_COLUMN = "accidents_per_100k"

BACKTEST_SCHEMA = "test_year int, train_rows bigint, test_rows bigint, mae double, rmse double, baseline_mae double"


def linear_count_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast daily counts with a least-squares baseline and compute its residuals.

    The model is trained on the earliest 80% of the panel, and the result has a prediction for each later row.
    Predictions are neither rounded nor clipped.
    """
    experiment = Experiment.by_time(Inputs(spark, tables_dir).panel())
    return with_residual(
        experiment.test_predictions(experiment.linear_model(), COUNT_LABEL),
        COUNT_LABEL,
        "predicted_count",
    )


def ridge_count_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast daily counts with a ridge regression."""
    experiment = Experiment.by_time(Inputs(spark, tables_dir).panel())
    return experiment.test_predictions(
        experiment.linear_model(Moments.ridge), COUNT_LABEL
    )


def lasso_count_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast daily counts with a lasso regression, which drops weak features."""
    experiment = Experiment.by_time(Inputs(spark, tables_dir).panel())
    return experiment.test_predictions(
        experiment.linear_model(Moments.lasso), COUNT_LABEL
    )


def forest_count_model(
    spark: SparkSession, tables_dir: str, forest: ForestSettings = ForestSettings()
) -> DataFrame:
    """Forecast daily counts with a random forest and return actual and predicted values."""
    experiment = Experiment.by_time(Inputs(spark, tables_dir).panel())
    return experiment.test_predictions(experiment.count_forest(forest), COUNT_LABEL)


def full_feature_count_models(
    spark: SparkSession, tables_dir: str, forest: ForestSettings = ForestSettings()
) -> DataFrame:
    """Forecast daily counts with least-squares and random forest models on the full feature set.

    The full set adds snow, visibility, wind and census features. Each test city-day has one row per
    ``model`` value: ``linear`` and ``forest``.
    """
    experiment = Experiment.by_time(
        Inputs(spark, tables_dir).full_panel(), ALL_FEATURES
    )
    models = {
        "linear": experiment.linear_model(),
        "forest": experiment.count_forest(forest),
    }
    return union_by_name(
        experiment.test_predictions(model, COUNT_LABEL).withColumn("model", F.lit(name))
        for name, model in models.items()
    )


def per_capita_rate_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast daily accidents per 100,000 residents, adding population and density as features.

    Uses the same train/test split and base features as the count models. Only cities with a positive
    population are included.
    """
    inputs = Inputs(spark, tables_dir)
    base_experiment = Experiment.by_time(inputs.panel())
    with_population_df = materialize(
        with_largest_population(
            base_experiment.prepared(), inputs.table("demographics")
        )
    )
    census_experiment = Experiment.of(with_population_df, ("population", "density"))
    moments = compute_moments(
        census_experiment.prepared("train"),
        base_experiment.features + census_experiment.features,
        RATE_COLUMN,
    )
    predictions_df = _predict(
        moments,
        Moments.least_squares,
        census_experiment.prepared("test"),
        "predicted_rate",
    )
    return predictions_df.select(*CITY_DAY_KEYS, RATE_COLUMN, "predicted_rate")


def city_count_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit one ridge regression per city and compare its errors with those of the pooled model.

    Returns one row for each city with both train and test data, showing where a per-city model performs better.
    """
    experiment = Experiment.by_time(Inputs(spark, tables_dir).panel())
    train_df = experiment.prepared("train")
    features = experiment.features
    moments = compute_moments(train_df, features, COUNT_LABEL)
    pooled_predictions_df = _predict(
        moments, Moments.ridge, experiment.prepared("test"), "pooled"
    )
    predictions_df = with_group_prediction(
        pooled_predictions_df,
        fit_ridge_per_group(train_df, features, COUNT_LABEL, CITY_KEYS),
        features,
        CITY_KEYS,
        "own",
    )
    return predictions_df.groupBy(*CITY_KEYS, "train_rows").agg(
        F.count("*").alias("test_rows"),
        _mae("own").alias("city_mae"),
        _rmse("own").alias("city_rmse"),
        _mae("pooled").alias("pooled_mae"),
    )


def yearly_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run a yearly expanding-window backtest of the least-squares model against a rolling-mean baseline.

    For each test year, both the model and the imputation values are fitted on earlier years only, to avoid
    data leakage.
    """
    labelled_df = materialize(select_labelled_rows(Inputs(spark, tables_dir).panel()))
    row_counts_by_year = dict(labelled_df.groupBy(F.year("date")).count().collect())

    def evaluate_year(test_year: int) -> tuple:
        split_expr = F.when(F.year("date") < test_year, "train").when(
            F.year("date") == test_year, "test"
        )
        experiment = Experiment.of(labelled_df.withColumn("split", split_expr))
        predictions_df = score(
            experiment.linear_model(), experiment.rows.filter("split = 'test'")
        )
        baseline_sql = (
            "prior_count_mean"
            if "prior_count_mean" in experiment.features
            else "double(NULL)"
        )
        metrics = predictions_df.agg(
            _mae("predicted_count"), _rmse("predicted_count"), _mae(baseline_sql)
        ).first()
        return (
            test_year,
            sum(
                count for year, count in row_counts_by_year.items() if year < test_year
            ),
            row_counts_by_year[test_year],
            *metrics,
        )

    return create_literal_df(
        spark,
        map_concurrently(spark, evaluate_year, sorted(row_counts_by_year)[1:]),
        BACKTEST_SCHEMA,
    )


def _predict(
    moments: Moments | None,
    solver: Callable[[Moments], LinearFit],
    features_df: DataFrame,
    output_col: str,
) -> DataFrame:
    """Fit a linear model from ``moments`` and add its predictions, or return no rows if ``moments`` is None."""
    if moments is None:
        return features_df.limit(0).withColumn(output_col, F.lit(None).cast("double"))
    return features_df.withColumn(output_col, F.expr(solver(moments).formula()))


def _mae(prediction_sql: str) -> Column:
    return F.expr(f"avg(abs({COUNT_LABEL} - {prediction_sql}))")


def _rmse(prediction_sql: str) -> Column:
    return F.expr(f"sqrt(avg(pow({COUNT_LABEL} - {prediction_sql}, 2)))")

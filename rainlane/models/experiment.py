"""Train/test splitting, feature preprocessing and model training for a panel."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainlane.models.features import CANDIDATE_FEATURES, Preprocessor, fit_preprocessor
from rainlane.models.forests import (
    ForestSettings,
    fit_forest_classifier,
    fit_forest_regressor,
)
from rainlane.models.linear import LinearFit, Moments, compute_moments
from rainlane.models.logistic import fit_logistic
from rainlane.models.oversampling import synthetic_rows, with_synthetic_rows
from rainlane.models.serving import score
from rainlane.operators.city_days import CITY_DAY_KEYS
from rainlane.operators.frames import available_columns
from rainlane.operators.history import with_prior_mean
from rainlane.operators.splitting import chronological_split, stratified_split
from rainlane.workspace import materialize

RISK_LABEL = "high_severity_flag"
COUNT_LABEL = "accident_count"

# Prediction column for each label.
OUTPUT_COLS = {RISK_LABEL: "probability", COUNT_LABEL: "predicted_count"}


def select_labelled_rows(
    panel: DataFrame, candidate_cols: Sequence[str] = CANDIDATE_FEATURES
) -> DataFrame:
    """Select the keys, labels and unimputed features, dropping rows where either label is missing."""
    labelled_df = with_prior_mean(panel).dropna(subset=list(OUTPUT_COLS))
    return labelled_df.select(
        *CITY_DAY_KEYS, *OUTPUT_COLS, *available_columns(labelled_df, candidate_cols)
    )


@dataclass(frozen=True)
class Experiment:
    """Trains pipeline models that include preprocessing, so they can score raw rows and be saved as is.

    Training methods return ``None`` when the training data is insufficient to fit a model.
    """

    rows: DataFrame
    preparation: Preprocessor

    @classmethod
    def of(
        cls, split_df: DataFrame, candidate_cols: Sequence[str] = CANDIDATE_FEATURES
    ) -> "Experiment":
        """Create an experiment, fitting the preprocessor on the rows whose ``split`` is ``train``."""
        return cls(
            split_df,
            fit_preprocessor(split_df.filter("split = 'train'"), candidate_cols),
        )

    @classmethod
    def by_time(
        cls, panel: DataFrame, candidate_cols: Sequence[str] = CANDIDATE_FEATURES
    ) -> "Experiment":
        """Create an experiment with a chronological 80/20 train/test split."""
        return cls.of(
            chronological_split(select_labelled_rows(panel, candidate_cols)),
            candidate_cols,
        )

    @classmethod
    def at_random(
        cls, panel: DataFrame, candidate_cols: Sequence[str] = CANDIDATE_FEATURES
    ) -> "Experiment":
        """Create an experiment with a random 80/20 train/test split, stratified by the risk label."""
        return cls.of(
            stratified_split(select_labelled_rows(panel, candidate_cols), RISK_LABEL),
            candidate_cols,
        )

    @property
    def features(self) -> list[str]:
        """The preprocessed feature columns used as model inputs."""
        return self.preparation.columns

    def prepared(self, split: str | None = None) -> DataFrame:
        """Return the preprocessed rows of the given split, or of both splits by default."""
        return self.preparation.apply(
            self.rows.filter(F.col("split") == split) if split else self.rows
        )

    def logistic_fit(self) -> LinearFit | None:
        """Fit a class-balanced logistic regression on the risk label and return its coefficients."""
        return fit_logistic(self.prepared("train"), self.features, RISK_LABEL)

    def logistic_model(self) -> PipelineModel | None:
        """Return the result of :meth:`logistic_fit` as a pipeline model."""
        fit = self.logistic_fit()
        return self.preparation.then(fit.classifier()) if fit else None

    def linear_model(
        self, solver: Callable[[Moments], LinearFit] = Moments.least_squares
    ) -> PipelineModel | None:
        """Fit a linear regression on the count label; ``solver`` selects least squares, ridge or lasso."""
        moments = compute_moments(self.prepared("train"), self.features, COUNT_LABEL)
        return (
            self.preparation.then(solver(moments).regressor(OUTPUT_COLS[COUNT_LABEL]))
            if moments
            else None
        )

    def risk_forest(
        self, settings: ForestSettings = ForestSettings()
    ) -> PipelineModel | None:
        """Fit a class-balanced random forest classifier on the risk label."""
        forest = fit_forest_classifier(
            self.prepared("train"), self.features, RISK_LABEL, settings
        )
        return self.preparation.then(forest) if forest else None

    def oversampled_train(self) -> DataFrame:
        """Oversample the preprocessed training set to balance the classes. Only synthetic rows have a ``sample_no``."""
        train_df = self.prepared("train")
        return materialize(
            with_synthetic_rows(
                train_df,
                synthetic_rows(train_df, self.features, RISK_LABEL),
                self.features,
                RISK_LABEL,
            )
        )

    def unweighted_risk_forest(
        self, train_df: DataFrame, settings: ForestSettings
    ) -> PipelineModel | None:
        """Fit an unweighted random forest classifier on the risk label, using already balanced training data."""
        forest = fit_forest_classifier(
            train_df, self.features, RISK_LABEL, settings, balanced=False
        )
        return self.preparation.then(forest) if forest else None

    def count_forest(
        self, settings: ForestSettings = ForestSettings()
    ) -> PipelineModel | None:
        """Fit a random forest regressor on the count label."""
        forest = fit_forest_regressor(
            self.prepared("train"),
            self.features,
            COUNT_LABEL,
            OUTPUT_COLS[COUNT_LABEL],
            settings,
        )
        return self.preparation.then(forest) if forest else None

    def test_predictions(
        self, model: PipelineModel | None, label_col: str
    ) -> DataFrame:
        """Return the keys, label and prediction for each test row, or an empty DataFrame if ``model`` is ``None``."""
        test_df = self.rows.filter("split = 'test'")
        return score_or_null(
            model, test_df if model else test_df.limit(0), label_col
        ).select(*CITY_DAY_KEYS, label_col, OUTPUT_COLS[label_col])


def score_or_null(
    model: PipelineModel | None, df: DataFrame, label_col: str
) -> DataFrame:
    """Return the input columns plus the prediction for ``label_col``, which is null if ``model`` is ``None``."""
    if model is None:
        return df.withColumn(OUTPUT_COLS[label_col], F.lit(None).cast("double"))
    return score(model, df.withColumn("_raw", F.struct("*"))).select(
        "_raw.*", OUTPUT_COLS[label_col]
    )

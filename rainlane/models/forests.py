"""Train random forests on preprocessed data and return them as MLlib models."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainlane.models.classification_trees import grow_classification_trees
from rainlane.models.examples import (
    FEATURES_COL,
    prepare_examples,
    build_assembler,
    balanced_weight,
    count_classes,
    task_count,
)
from rainlane.models.regression_trees import (
    MAX_DEPTH,
    compute_bin_edges,
    grow_regression_trees,
)
from rainlane.models.sampling import features_per_node
from rainlane.models.serving import CLASS_PROBABILITIES_COL
from rainlane.models.tree_export import to_classification_forest, to_regression_forest
from rainlane.operators.frames import available_columns, create_literal_df
from rainlane.operators.splitting import SEED

MIN_ROWS_PER_TASK = 1000
# Above this many bins per tree level, classification falls back to MLlib, which handles a level in several passes.
MAX_BINS_PER_LEVEL = 2**24

# The features on which trees tend to split first. Sorting by them keeps rows that take the same
# branches together, which improves CPU cache locality.
LEADING_FEATURES = (
    "is_holiday",
    "is_rainy",
    "is_weekend",
    "prior_count_mean",
    "accident_count_lag1",
)


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Each extra level of depth roughly doubles the model size."""

    trees: int = 400
    max_depth: int = 6
    max_bins: int = 64
    seed: int = SEED

    def params(self) -> dict:
        """Return the settings as MLlib estimator parameters."""
        return {
            "numTrees": self.trees,
            "maxDepth": self.max_depth,
            "maxBins": self.max_bins,
            "seed": self.seed,
            "featuresCol": FEATURES_COL,
            "cacheNodeIds": True,
        }

    def suit_histograms(self) -> bool:
        """Return whether the trees are shallow enough for level-wise, histogram-based training."""
        return 0 < self.max_depth <= MAX_DEPTH and self.trees > 0 and self.max_bins > 1


def fit_forest_classifier(
    train_df: DataFrame,
    features: Sequence[str],
    label_col: str,
    settings: ForestSettings,
    balanced: bool = True,
) -> PipelineModel | None:
    """Fit a forest that predicts ``probability``; ``None`` if a class is missing. ``balanced`` weights classes equally."""
    num_neg, num_pos = count_classes(train_df, label_col)
    if not (num_neg and num_pos):
        return None
    weight = balanced_weight(label_col, num_neg, num_pos) if balanced else F.lit(1.0)
    examples_df = _prepare_forest_examples(
        train_df, features, label_col, weight, num_neg + num_pos
    )
    forest = _fit_classification_forest(
        examples_df, num_neg + num_pos, len(features), settings
    )
    # Copying drops the training summary, which references the SparkSession and cannot always be serialised to a task.
    scorer = (
        forest.copy()
        .setProbabilityCol(CLASS_PROBABILITIES_COL)
        .setRawPredictionCol("")
        .setPredictionCol("")
    )
    return PipelineModel([build_assembler(features), scorer])


def fit_forest_regressor(
    train_df: DataFrame,
    features: Sequence[str],
    label_col: str,
    output_col: str,
    settings: ForestSettings,
) -> PipelineModel | None:
    """Fit a forest that writes its mean tree prediction to ``output_col``; return ``None`` if there are no rows."""
    num_rows, min_label, max_label = train_df.agg(
        F.count("*"), F.min(label_col), F.max(label_col)
    ).first()
    if not num_rows:
        return None
    forest = _fit_regression_forest(
        _prepare_forest_examples(train_df, features, label_col, F.lit(1.0), num_rows),
        num_rows,
        output_col,
        settings,
    )
    # Clamp to the label range: on tiny datasets a tree's bootstrap sample can be empty, and such a tree predicts 0.
    clamp_expr = f"least(greatest({output_col}, {float(min_label)!r}D), {float(max_label)!r}D) AS {output_col}"
    clamp = SQLTransformer(
        statement=f"SELECT * EXCEPT ({output_col}), {clamp_expr} FROM __THIS__"
    )
    return PipelineModel([build_assembler(features), forest, clamp])


def feature_importances(
    spark: SparkSession, model: PipelineModel | None, top_n: int = 20
) -> DataFrame:
    """Return the forest's ``top_n`` features by impurity-based importance, ranked from 1."""
    importances = []
    if model:
        stages = model.stages
        assembler_idx = next(
            index
            for index, stage in enumerate(stages)
            if isinstance(stage, VectorAssembler)
        )
        importances = zip(
            stages[assembler_idx].getInputCols(),
            stages[assembler_idx + 1].featureImportances.toArray().tolist(),
        )
    ranked = sorted(importances, key=lambda entry: (-entry[1], entry[0]))[:top_n]
    records = [
        (name, importance, rank)
        for rank, (name, importance) in enumerate(ranked, start=1)
    ]
    return create_literal_df(
        spark, records, "feature string, importance double, importance_rank int"
    )


def _fit_classification_forest(
    examples_df: DataFrame, num_rows: int, num_features: int, settings: ForestSettings
) -> RandomForestClassificationModel:
    """Fit an MLlib-equivalent forest, falling back to MLlib for large forests or labels other than 0 and 1."""
    params = settings.params() | {
        "featureSubsetStrategy": "sqrt",
        "weightCol": "weight",
    }
    num_bins = (
        settings.trees
        * 2 ** (settings.max_depth - 1)
        * features_per_node(num_features)
        * settings.max_bins
    )
    weight_by_label = dict(examples_df.select("label", "weight").distinct().take(3))
    if not (
        settings.suit_histograms()
        and 0 < num_bins <= MAX_BINS_PER_LEVEL
        and set(weight_by_label) == {0, 1}
    ):
        return RandomForestClassifier(**params).fit(examples_df)
    edges = compute_bin_edges(examples_df, num_rows, settings.max_bins, settings.seed)
    class_weights = [weight_by_label[0], weight_by_label[1]]
    levels = grow_classification_trees(
        examples_df,
        edges,
        class_weights,
        settings.trees,
        settings.max_depth,
        settings.seed,
    )
    return to_classification_forest(examples_df.sparkSession, levels, edges, params)


def _fit_regression_forest(
    examples_df: DataFrame, num_rows: int, output_col: str, settings: ForestSettings
) -> RandomForestRegressionModel:
    """Fit an MLlib-equivalent forest. MLlib scans every row per tree and level, so it is used only for deep trees."""
    params = settings.params() | {
        "featureSubsetStrategy": "all",
        "predictionCol": output_col,
    }
    if not settings.suit_histograms():
        return RandomForestRegressor(**params).fit(examples_df)
    edges = compute_bin_edges(examples_df, num_rows, settings.max_bins, settings.seed)
    levels = grow_regression_trees(
        examples_df, edges, settings.trees, settings.max_depth, settings.seed
    )
    return to_regression_forest(examples_df.sparkSession, levels, edges, params)


def _prepare_forest_examples(
    train_df: DataFrame,
    features: Sequence[str],
    label_col: str,
    weight: Column,
    num_rows: int,
) -> DataFrame:
    sort_cols = available_columns(train_df.select(*features), LEADING_FEATURES)
    return prepare_examples(
        train_df,
        features,
        label_col,
        weight,
        task_count(num_rows, MIN_ROWS_PER_TASK),
        sort_cols,
    )

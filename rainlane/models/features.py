"""Feature preprocessing, fitted on training data only and exported as a pipeline stage."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainlane.concurrency import run_concurrently
from rainlane.operators.frames import available_columns, create_literal_df
from rainlane.operators.quantiles import quantile, cumulative_value_counts

# Calendar, weather and history columns that models use when present in the panel.
CANDIDATE_FEATURES = (
    "month",
    "day_of_week",
    "is_weekend",
    "is_holiday",
    "season",
    "temperature",
    "precipitation",
    "is_rainy",
    "is_snowy",
    "low_visibility",
    "accident_count_lag1",
    "prior_count_mean",
)

ALL_FEATURES = (
    *CANDIDATE_FEATURES,
    "snow",
    "visibility",
    "wind_speed",
    "is_foggy",
    "population",
    "density",
)

# One-hot encoding adds a column per category, so string features with a higher cardinality are rejected.
MAX_CATEGORIES = 1000

PARAMETER_SCHEMA = """
    feature string, status string, missing_count bigint, fill_number double, fill_text string, categories string"""


@dataclass(frozen=True)
class FeatureStats:
    """Training statistics for one candidate feature. ``fill`` is the imputation value: the median or string mode."""

    name: str
    missing_count: int | None = None
    fill: float | str | None = None
    categories: tuple[str, ...] = ()

    @property
    def status(self) -> str:
        """``absent`` if the column does not exist, ``dropped`` if all its values are missing, otherwise ``used``."""
        if self.missing_count is None:
            return "absent"
        return "dropped" if self.fill is None else "used"


@dataclass(frozen=True)
class Preprocessor:
    """Imputes missing values and one-hot encodes string features. Unseen categories encode as all zeros."""

    features: tuple[FeatureStats, ...]

    @property
    def columns(self) -> list[str]:
        """Names of the unscaled model input columns: numeric features first, then one-hot indicators."""
        return list(self._expressions())

    def stage(self) -> SQLTransformer:
        """Build a preprocessing stage that can be saved with a model and applied to a stream."""
        expressions = self._expressions()
        replaced_cols = [
            f"`{feature.name}`"
            for feature in self.features
            if feature.name in expressions
        ]
        passthrough = f"* EXCEPT ({', '.join(replaced_cols)})" if replaced_cols else "*"
        select_exprs = [
            passthrough,
            *[f"{expression} AS `{name}`" for name, expression in expressions.items()],
        ]
        return SQLTransformer(
            statement=f"SELECT {', '.join(select_exprs)} FROM __THIS__"
        )

    def apply(self, rows: DataFrame) -> DataFrame:
        """Add :attr:`columns` to the DataFrame, replacing raw features of the same name."""
        return self.stage().transform(rows)

    def then(self, model: PipelineModel) -> PipelineModel:
        """Prepend the preprocessing stage to ``model`` so that it accepts raw features."""
        return PipelineModel([self.stage(), *model.stages])

    def parameters(self, spark: SparkSession) -> DataFrame:
        """Return the fitted parameters, one row per candidate feature."""
        records = []
        for feature in self.features:
            categorical_params = (None, feature.fill, ",".join(feature.categories))
            params = (
                categorical_params if feature.categories else (feature.fill, None, None)
            )
            records.append(
                (feature.name, feature.status, feature.missing_count, *params)
            )
        return create_literal_df(spark, records, PARAMETER_SCHEMA)

    def _expressions(self) -> dict[str, str]:
        numeric = [
            feature
            for feature in self.features
            if feature.status == "used" and not feature.categories
        ]
        expressions = {
            feature.name: f"coalesce({_finite_double_sql(feature.name)}, {feature.fill!r}D)"
            for feature in numeric
        }
        for feature in self.features:
            for category in feature.categories:
                name = indicator_name(feature.name, category)
                while name in expressions:
                    name += "_"
                expressions[name] = (
                    f"double(coalesce(`{feature.name}`, {_sql_string_literal(feature.fill)}) = {_sql_string_literal(category)})"
                )
        return expressions


def fit_preprocessor(
    train_df: DataFrame, candidates: Sequence[str] = CANDIDATE_FEATURES
) -> Preprocessor:
    """Fit imputation values and categories for the candidate features present in the training data."""
    dtypes = dict(train_df.dtypes)
    string_cols = [
        name
        for name in available_columns(train_df, candidates)
        if dtypes[name] == "string"
    ]
    numeric_cols = [
        name
        for name in available_columns(train_df, candidates)
        if dtypes[name] != "string"
    ]
    results = run_concurrently(
        train_df.sparkSession,
        lambda: _fit_numeric_features(train_df, numeric_cols),
        lambda: _fit_categorical_features(train_df, string_cols),
    )
    stats_by_name = {
        feature.name: feature for features in results for feature in features
    }
    return Preprocessor(
        tuple(stats_by_name.get(name, FeatureStats(name)) for name in candidates)
    )


def indicator_name(feature: str, category: str) -> str:
    """Return the one-hot column name for a category, such as ``season_fall``."""
    return re.sub(r"\W", "_", f"{feature}_{category.lower()}")


def _fit_numeric_features(
    train_df: DataFrame, columns: list[str]
) -> list[FeatureStats]:
    if not columns:
        return []
    long_df = train_df.selectExpr(
        *[f"{_finite_double_sql(name)} AS `{name}`" for name in columns]
    ).unpivot([], None, "feature", "cell")
    counts_df = cumulative_value_counts(
        long_df,
        "cell",
        ["feature"],
        also=[F.count_if(F.isnull("cell")).alias("missing")],
    )
    stats_df = counts_df.groupBy("feature").agg(F.sum("missing"), quantile(0.5))
    stats_by_name = {
        name: FeatureStats(name, missing, median)
        for name, missing, median in stats_df.collect()
    }
    return [
        stats_by_name.get(name, FeatureStats(name, missing_count=0)) for name in columns
    ]


def _fit_categorical_features(
    train_df: DataFrame, columns: list[str]
) -> list[FeatureStats]:
    if not columns:
        return []
    limit = (MAX_CATEGORIES + 1) * len(columns)
    counts = (
        train_df.unpivot([], columns, "feature", "cell")
        .groupBy("feature", "cell")
        .count()
        .take(limit + 1)
    )
    if len(counts) > limit:
        raise ValueError(f"Too many categories to encode in {', '.join(columns)}")
    features = []
    for name in columns:
        value_counts = {
            value: count for feature, value, count in counts if feature == name
        }
        missing = value_counts.pop(None, 0)
        categories = tuple(sorted(value_counts))
        features.append(
            FeatureStats(
                name,
                missing,
                max(categories, key=value_counts.get, default=None),
                categories,
            )
        )
    return features


def _finite_double_sql(name: str) -> str:
    return f"CASE WHEN abs(double(`{name}`)) < double('inf') THEN double(`{name}`) END"


def _sql_string_literal(value: str) -> str:
    """Quote a string as a SQL literal. Escaping all punctuation also prevents variable and table-name substitution."""
    return (
        "'"
        + re.sub(
            r"[\x00-\x1f!-/:-@\[-`{-~]", lambda match: f"\\u{ord(match[0]):04x}", value
        )
        + "'"
    )

"""Exact evaluation metrics for scored rows, computed for any number of models at once.

``by`` lists the grouping columns that identify a model or period. Labels are 0 and 1. Rows with a
missing score are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainlane.functions.values import finite_or_null
from rainlane.operators.city_days import CITY_DAY_KEYS
from rainlane.operators.frames import stack
from rainlane.operators.joins import join_lookup
from rainlane.operators.ranking import with_running_totals
from rainlane.workspace import materialize

# Default decision thresholds for a sweep: 0.05, 0.10, ... 0.95.
THRESHOLDS = tuple(step / 20 for step in range(1, 20))

CLASS_METRICS = ("precision", "recall", "f1")

# Approximate ROC AUC uses SKETCH_POINTS quantiles per class, each within a rank error of
# 1 / SKETCH_ACCURACY. The total error is at most 1 / SKETCH_POINTS + 2 / SKETCH_ACCURACY.
SKETCH_POINTS = 250
SKETCH_ACCURACY = 2000

# Macro F1 scores within this tolerance are treated as tied, to allow for floating-point error.
_ROUNDING_TOLERANCE = 1e-15


def forecast_outcomes(forecasts: DataFrame, city_days: DataFrame) -> DataFrame:
    """Join forecasts to the actual ``label`` and count, and add ``residual``. Days without accidents are dropped."""
    dated_forecasts = forecasts.withColumnRenamed("forecast_date", "date")
    actuals = city_days.select(
        *CITY_DAY_KEYS, F.col("high_severity_flag").alias("label"), "accident_count"
    )
    matched = join_lookup(dated_forecasts, actuals, CITY_DAY_KEYS, "inner").select(
        "forecast_id",
        "model_name",
        *CITY_DAY_KEYS,
        "label",
        finite_or_null(F.col("risk_score")).alias("risk_score"),
        "accident_count",
        finite_or_null(F.col("predicted_count")).alias("predicted_count"),
    )
    return with_residual(matched, "accident_count", "predicted_count")


def with_residual(scored: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Add ``residual``, the actual value minus the predicted one."""
    return scored.withColumn("residual", F.col(actual) - F.col(predicted))


def ranking_metrics(
    scored: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``positives``, ``negatives``, ``roc_auc`` and ``average_precision`` without binning or interpolation.

    Tied scores form a single point on each curve. ROC AUC is null when either class is absent.
    """
    counts = (
        scored.dropna(subset=[score]).groupBy(*by, score).agg(*_class_counts(label))
    )
    curve = with_running_totals(
        counts, [F.desc(score)], ["positives", "negatives"], by
    ).selectExpr(
        "*",
        "negatives * (positives_before + positives / 2) AS wins",
        "positives_before + positives AS tp",
        "negatives_before + negatives AS fp",
    )
    return curve.groupBy(*by).agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        F.expr(
            "try_divide(sum(wins), double(sum(positives)) * sum(negatives)) AS roc_auc"
        ),
        _share("sum(positives * try_divide(tp, tp + fp))", "sum(positives)").alias(
            "average_precision"
        ),
    )


def approximate_roc_auc(
    scored: DataFrame, label: str, score: str, by: Sequence[str]
) -> DataFrame:
    """Estimate ROC AUC to within 0.005 in a single pass, using one quantile sketch per class.

    Evenly spaced quantiles approximate each class's score distribution, regardless of its location or spread.
    """
    percentiles_sql = ", ".join(
        f"{(index + 0.5) / SKETCH_POINTS}D" for index in range(SKETCH_POINTS)
    )

    def build_sketch_sql(class_label: int) -> str:
        sketch = f"percentile_approx(if({label} = {class_label}, {score}, NULL), array({percentiles_sql}), {SKETCH_ACCURACY})"
        return f"transform(coalesce({sketch}, array()), point -> struct(point, {class_label} AS class))"

    sketch_points = F.expr(
        f"concat({build_sketch_sql(1)}, {build_sketch_sql(0)}) AS points"
    )
    sketches = (
        scored.dropna(subset=[score])
        .groupBy(*by)
        .agg(*_class_counts(label), sketch_points)
    )
    score_window = Window.partitionBy(*by).orderBy("point")
    average_rank = (F.rank().over(score_window) + F.count("*").over(score_window)) / 2
    auc = (
        F.sum(F.col("rank") * F.col("class")) / SKETCH_POINTS - (SKETCH_POINTS + 1) / 2
    ) / SKETCH_POINTS
    return (
        sketches.select(*by, "positives", "negatives", F.inline_outer("points"))
        .withColumn("rank", average_rank)
        .groupBy(*by, "positives", "negatives")
        .agg(
            F.when(F.expr("positives > 0 AND negatives > 0"), auc).alias(
                "roc_auc_estimate"
            )
        )
    )


def threshold_sweep(
    scored: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    thresholds: Sequence[float] = THRESHOLDS,
) -> DataFrame:
    """Compute confusion counts and macro F1 for ``score >= threshold`` at every threshold in a single pass.

    ``is_best`` flags the highest macro F1, with ties broken by the lowest threshold.
    """
    threshold_structs_sql = ", ".join(
        f"""struct({step} AS step, {threshold!r}D AS threshold,
                   count_if({label} = 1 AND {score} >= {threshold!r}D) AS tp,
                   count_if({label} = 0 AND {score} >= {threshold!r}D) AS fp)"""
        for step, threshold in enumerate(sorted(map(float, thresholds)), start=1)
    )
    confusion_counts = (
        scored.dropna(subset=[score])
        .groupBy(*by)
        .agg(*_class_counts(label), F.expr(f"array({threshold_structs_sql}) AS steps"))
        .selectExpr("*", "inline(steps)")
        .selectExpr("* EXCEPT (steps)", "positives - tp AS fn", "negatives - fp AS tn")
    )
    # F1 is null for a class absent from both labels and predictions; macro F1 then uses the other class only.
    positive_f1, negative_f1 = (
        F.expr(f"try_divide(2 * {hits}, 2 * {hits} + fp + fn)") for hits in ("tp", "tn")
    )
    sweep_window = Window.partitionBy(*by, "positives", "negatives")
    return (
        confusion_counts.withColumn(
            "macro_f1",
            F.coalesce((positive_f1 + negative_f1) / 2, positive_f1, negative_f1),
        )
        .withColumn(
            "is_top",
            F.col("macro_f1")
            >= F.max("macro_f1").over(sweep_window) - _ROUNDING_TOLERANCE,
        )
        .withColumn(
            "is_best",
            F.col("step")
            == F.min(F.when(F.col("is_top"), F.col("step"))).over(sweep_window),
        )
        .select(*by, "step", "threshold", "tp", "fp", "fn", "tn", "macro_f1", "is_best")
    )


def best_threshold(
    scored: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    thresholds: Sequence[float] = THRESHOLDS,
) -> DataFrame:
    """Return the best :func:`threshold_sweep` row per group with scored rows. Pass one threshold to evaluate only it."""
    return (
        threshold_sweep(scored, label, score, by, thresholds)
        .filter("is_best")
        .drop("step", "is_best")
    )


def evaluate_threshold_holdout(
    scored: DataFrame, label: str, score: str, by: Sequence[str], period: str
) -> DataFrame:
    """Compare each period's macro F1 at the previous period's best threshold with its own ``best_macro_f1``."""
    threshold_window = Window.partitionBy(*by, "step").orderBy(period)
    period_sweeps = threshold_sweep(scored, label, score, [*by, period]).withColumns(
        {
            "tuned_on": F.lag(F.when(F.col("is_best"), F.col(period))).over(
                threshold_window
            ),
            "best_macro_f1": F.max("macro_f1").over(Window.partitionBy(*by, period)),
        }
    )
    holdout_metrics = period_sweeps.filter("tuned_on IS NOT NULL")
    return holdout_metrics.select(
        *by, period, "tuned_on", "threshold", "macro_f1", "best_macro_f1"
    )


def confusion_matrix(confusion_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot each :func:`best_threshold` row into its four confusion matrix cells, including zero counts."""
    cells = [
        {
            "actual": F.lit(actual),
            "predicted": F.lit(predicted),
            "row_count": F.col(count_col),
        }
        for actual, predicted, count_col in (
            (0, 0, "tn"),
            (0, 1, "fp"),
            (1, 0, "fn"),
            (1, 1, "tp"),
        )
    ]
    return stack(confusion_counts, cells, keep=[*by, "threshold"]).select(
        *by, "actual", "predicted", "threshold", "row_count"
    )


def classification_report(
    confusion_counts: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Report per-class and averaged precision, recall and F1, with support, for each :func:`best_threshold` row.

    A class absent from both labels and predictions is excluded from the report and its averages.
    """
    class_entries = [
        {
            "entry": F.lit("0"),
            **_class_metrics(hits="tn", false_alarms="fn", misses="fp"),
        },
        {
            "entry": F.lit("1"),
            **_class_metrics(hits="tp", false_alarms="fp", misses="fn"),
        },
    ]
    class_metrics = materialize(
        stack(confusion_counts, class_entries, keep=by).filter("occurs")
    )
    summary_formulas = {
        "accuracy": {
            "precision": "NULL",
            "recall": "NULL",
            "f1": "sum(hits) / sum(support)",
        },
        "macro avg": {name: f"avg({name})" for name in CLASS_METRICS},
        "weighted avg": {
            name: f"sum({name} * support) / sum(support)" for name in CLASS_METRICS
        },
    }
    summary_structs = [
        F.struct(
            F.lit(entry).alias("entry"),
            *[F.expr(formula).alias(name) for name, formula in formulas.items()],
        )
        for entry, formulas in summary_formulas.items()
    ]
    overall = class_metrics.groupBy(*by).agg(
        F.array(*summary_structs).alias("lines"), F.sum("support").alias("support")
    )
    per_class = class_metrics.select(*by, "entry", *CLASS_METRICS, "support")
    return per_class.unionByName(overall.select(*by, F.inline("lines"), "support"))


def with_positive_class_metrics(confusion_counts: DataFrame) -> DataFrame:
    """Add ``accuracy`` and the positive class's ``precision``, ``recall`` and ``f1`` to confusion counts."""
    metrics = _class_metrics(hits="tp", false_alarms="fp", misses="fn")
    accuracy = _share("tp + tn", "tp + fp + fn + tn")
    return confusion_counts.withColumns(
        {"accuracy": accuracy, **{name: metrics[name] for name in CLASS_METRICS}}
    )


def regression_metrics(
    scored: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``scored_rows``, ``mae``, ``mse``, ``rmse`` and ``r2``.

    ``r2`` is null for a single row. If the actual values are constant, it is 1 for perfect predictions and 0 otherwise.
    """
    error_stats = (
        with_residual(scored, actual, predicted)
        .filter("residual IS NOT NULL")
        .groupBy(*by)
        .agg(
            F.count("*").alias("scored_rows"),
            F.expr("avg(abs(residual)) AS mae"),
            F.expr("avg(residual * residual) AS mse"),
            F.expr(
                f"if(min({actual}) < max({actual}), var_pop({actual}), 0) AS variance"
            ),
        )
    )
    r2_sql = "CASE WHEN scored_rows < 2 THEN NULL WHEN variance > 0 THEN 1 - mse / variance ELSE double(mse = 0) END AS r2"
    return error_stats.selectExpr("* EXCEPT (variance)", "sqrt(mse) AS rmse", r2_sql)


def _class_counts(label: str) -> list[Column]:
    return [
        F.expr(f"count_if({label} = 1) AS positives"),
        F.expr(f"count_if({label} = 0) AS negatives"),
    ]


def _class_metrics(hits: str, false_alarms: str, misses: str) -> dict[str, Column]:
    """Build a class's metric expressions from its true positive, false positive and false negative columns."""
    return {
        "precision": _share(hits, f"{hits} + {false_alarms}"),
        "recall": _share(hits, f"{hits} + {misses}"),
        "f1": _share(f"2 * {hits}", f"2 * {hits} + {false_alarms} + {misses}"),
        "support": F.expr(f"{hits} + {misses}"),
        "hits": F.col(hits),
        "occurs": F.expr(f"{hits} + {false_alarms} + {misses} > 0"),
    }


def _share(numerator: str, denominator: str) -> Column:
    return F.expr(f"coalesce(try_divide({numerator}, {denominator}), 0)")

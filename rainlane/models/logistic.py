"""Class-balanced logistic regression."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainlane.models.examples import (
    FEATURES_COL,
    prepare_examples,
    balanced_weight,
    count_classes,
    task_count,
)
from rainlane.models.linear import LinearFit, cross_product_matrix
from rainlane.operators.frames import evaluate_once

MAX_ITERATIONS = 3000
MAX_NEWTON_STEPS = 50
CONVERGENCE_TOLERANCE_PER_ROW = 1e-9
MIN_ROWS_PER_TASK = 50_000


def fit_logistic(
    train_df: DataFrame, features: Sequence[str], label_col: str
) -> LinearFit | None:
    """Minimise the class-balanced log loss plus half the squared coefficients; return ``None`` if a class is missing.

    MLlib stops when the loss plateaus. On large datasets this happens early along directions constrained only
    by the L2 penalty, such as raising all season coefficients and lowering the intercept. Newton steps
    then refine the solution, and one is nearly always enough.
    """
    num_neg, num_pos = count_classes(train_df, label_col)
    if not (num_neg and num_pos):
        return None
    num_rows = num_neg + num_pos
    weight = balanced_weight(label_col, num_neg, num_pos)
    examples_df = prepare_examples(
        train_df, features, label_col, weight, task_count(num_rows, MIN_ROWS_PER_TASK)
    )
    model = LogisticRegression(
        featuresCol=FEATURES_COL,
        weightCol="weight",
        family="binomial",
        regParam=1 / num_rows,
        standardization=False,
        maxIter=MAX_ITERATIONS - MAX_NEWTON_STEPS,
    ).fit(examples_df)
    initial_weights = np.append(model.intercept, model.coefficients.toArray())
    return LinearFit.of(
        features,
        _minimise_newton(
            examples_df,
            features,
            initial_weights,
            CONVERGENCE_TOLERANCE_PER_ROW * num_rows,
        ),
    )


def _minimise_newton(
    examples_df: DataFrame,
    features: Sequence[str],
    weights: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Take Newton steps until the predicted loss decrease is below ``tolerance``, halving any that raise the loss."""
    step, best_loss = np.zeros_like(weights), np.inf
    for _ in range(MAX_NEWTON_STEPS):
        loss, gradient, hessian = _compute_loss_and_derivatives(
            examples_df, LinearFit.of(features, weights + step)
        )
        if loss > best_loss:
            step = step / 2
            continue
        weights, best_loss = weights + step, loss
        step = -np.linalg.solve(hessian, gradient)
        if -gradient @ step / 2 < tolerance:
            return weights + step
    raise ArithmeticError("The logistic regression did not converge")


def _compute_loss_and_derivatives(
    examples_df: DataFrame, fit: LinearFit
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the regularised loss, gradient and Hessian at ``fit`` in a single pass."""
    scored_df = evaluate_once(examples_df, _odds=F.expr(fit.formula())).selectExpr(
        "*", "1 / (1 + exp(-_odds)) AS _chance"
    )
    terms = ["1", *[f"`{name}`" for name in fit.coefficients]]
    row_loss = "greatest(_odds, 0) - label * _odds + log1p(exp(-abs(_odds)))"
    factors = [
        row_loss,
        "_chance - label",
        *[f"_chance * (1 - _chance) * {term}" for term in terms],
    ]
    sums = cross_product_matrix(
        scored_df, [f"weight * {term}" for term in terms], factors
    )
    penalty = np.diag([0.0] + [1.0] * len(fit.coefficients))
    penalty_gradient = penalty @ fit.weights
    return (
        sums[0, 0] + penalty_gradient @ penalty_gradient / 2,
        sums[:, 1] + penalty_gradient,
        sums[:, 2:] + penalty,
    )

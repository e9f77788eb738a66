"""Least squares, ridge and lasso regression on unscaled features, each fitted in one pass over the training data.

Spark aggregates the cross products of all column pairs. That small matrix gives the exact solution, even
where MLlib's solver does not: MLlib rescales the label and cannot solve exactly for collinear features
such as a full set of season indicators.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainlane.operators.joins import join_lookup

# Default regularisation strengths.
RIDGE_ALPHA = 1.0
LASSO_ALPHA = 0.05

# Eigenvalues of the feature correlation matrix below this threshold are treated as exact collinearity.
COLLINEARITY_TOLERANCE = 1e-11
LASSO_TOLERANCE = 1e-10
LASSO_MAX_SWEEPS = 10_000


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model: an intercept and one coefficient per feature."""

    intercept: float
    coefficients: Mapping[str, float]

    @classmethod
    def of(cls, features: Sequence[str], weights: np.ndarray) -> "LinearFit":
        """Build a fit from feature names and a :attr:`weights` vector."""
        return cls(
            float(weights[0]), dict(zip(features, weights[1:].tolist(), strict=True))
        )

    @property
    def weights(self) -> np.ndarray:
        """The intercept followed by the coefficients."""
        return np.array([self.intercept, *self.coefficients.values()])

    def formula(self) -> str:
        """Return the linear predictor as a SQL expression."""
        terms = [
            f"{float(value)!r}D * `{name}`" for name, value in self.coefficients.items()
        ]
        return " + ".join([f"{float(self.intercept)!r}D", *terms])

    def regressor(self, output_col: str) -> PipelineModel:
        """Build a model that adds the linear predictor as ``output_col``."""
        return _build_sql_model(f"{self.formula()} AS {output_col}")

    def classifier(self) -> PipelineModel:
        """Build a model that treats the linear predictor as log odds and adds a ``probability`` column."""
        return _build_sql_model(f"1 / (1 + exp(-({self.formula()}))) AS probability")


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics: the row count, means and centred cross products of the features followed by the label."""

    features: Sequence[str]
    size: float
    means: np.ndarray
    scatter: np.ndarray

    def least_squares(self) -> LinearFit:
        """Fit ordinary least squares, returning the minimum-norm solution if features are collinear."""
        xtx, xty = self._normal_equations()
        # Determine rank on standardised features, so a large-scale column like population cannot dominate a 0/1 flag.
        scale = np.sqrt(np.where(np.diag(xtx) > 0, np.diag(xtx), 1.0))
        eigvals, eigvecs = np.linalg.eigh(xtx / np.outer(scale, scale))
        eigvecs = eigvecs / scale[:, None]
        nonzero = eigvals > COLLINEARITY_TOLERANCE
        coefs = eigvecs[:, nonzero] @ (eigvecs[:, nonzero].T @ xty / eigvals[nonzero])
        null_basis = np.linalg.qr(eigvecs[:, ~nonzero]).Q
        return self._fit(coefs - null_basis @ (null_basis.T @ coefs))

    def ridge(self, alpha: float = RIDGE_ALPHA) -> LinearFit:
        """Minimise the residual sum of squares plus ``alpha`` times the squared L2 norm of the coefficients."""
        xtx, xty = self._normal_equations()
        return self._fit(np.linalg.solve(xtx + alpha * np.eye(len(xty)), xty))

    def lasso(self, alpha: float = LASSO_ALPHA) -> LinearFit:
        """Minimise half the mean squared error plus ``alpha`` times the L1 norm of the coefficients.

        Coordinate descent (Friedman, Hastie and Tibshirani, 2010) finds the coefficients' signs. It converges slowly
        when features are nearly collinear, so each sweep is followed by a direct active-set solve for those signs.
        """
        xtx, xty = (term / self.size for term in self._normal_equations())
        variances = np.diag(xtx).clip(0)
        tolerance = LASSO_TOLERANCE * np.sqrt(max(self.scatter[-1, -1], 0) / self.size)
        coefs = np.zeros(len(xty))
        for _ in range(LASSO_MAX_SWEEPS):
            prev_coefs = coefs.copy()
            for j in np.flatnonzero(variances):
                residual_cov = xty[j] - xtx[j] @ coefs + variances[j] * coefs[j]
                coefs[j] = (
                    np.sign(residual_cov)
                    * max(abs(residual_cov) - alpha, 0)
                    / variances[j]
                )
            if np.all(np.abs(coefs - prev_coefs) * np.sqrt(variances) <= tolerance):
                return self._fit(coefs)
            _solve_active_set(xtx, xty, coefs, alpha)
        raise ArithmeticError(
            f"The lasso did not converge in {LASSO_MAX_SWEEPS} sweeps"
        )

    def _normal_equations(self) -> tuple[np.ndarray, np.ndarray]:
        return self.scatter[:-1, :-1], self.scatter[:-1, -1]

    def _fit(self, coefs: np.ndarray) -> LinearFit:
        intercept = self.means[-1] - self.means[:-1] @ coefs
        return LinearFit.of(self.features, np.append(intercept, coefs))


def compute_moments(
    train_df: DataFrame, features: Sequence[str], label_col: str
) -> Moments | None:
    """Compute sufficient statistics from preprocessed training data; return ``None`` if there are no rows."""
    columns = [*features, label_col]
    first_row = train_df.select(columns).first()
    if first_row is None:
        return None
    # Shifting by the first row keeps the sums small, and makes those of a constant column exactly 0.
    terms = [
        "1",
        *[f"`{name}` - {float(value)!r}D" for name, value in zip(columns, first_row)],
    ]
    gram = cross_product_matrix(train_df, terms, terms)
    num_rows, column_sums = gram[0, 0], gram[0, 1:]
    scatter = gram[1:, 1:] - np.outer(column_sums, column_sums) / num_rows
    return Moments(
        features, num_rows, np.array(first_row, float) + column_sums / num_rows, scatter
    )


def fit_ridge_per_group(
    train_df: DataFrame,
    features: Sequence[str],
    label_col: str,
    group_cols: Sequence[str],
    alpha: float = RIDGE_ALPHA,
) -> DataFrame:
    """Fit a ridge regression per group, returning its ``train_rows`` count and ``weights`` (intercept first).

    Only each group's cross products are shuffled, never its rows, and the groups are solved in
    vectorised batches.
    """
    dim = len(features) + 2
    penalty = np.diag([0.0] + [alpha] * len(features))

    @F.pandas_udf("array<double>")
    def solve(flat_grams: pd.Series) -> pd.Series:
        grams = np.stack(flat_grams.to_numpy()).reshape(-1, dim, dim)
        return pd.Series(
            list(
                np.linalg.solve(grams[:, :-1, :-1] + penalty, grams[:, :-1, -1:])[
                    :, :, 0
                ]
            )
        )

    terms = ["1", *[f"`{name}`" for name in (*features, label_col)]]
    gram_rows_df = _cross_product_rows(train_df, terms, terms, group_cols)
    grams_df = gram_rows_df.groupBy(*group_cols).agg(
        F.expr("flatten(sort_array(collect_list(struct(line, sums))).sums) AS cells")
    )
    return grams_df.select(
        *group_cols,
        F.expr("bigint(cells[0]) AS train_rows"),
        solve("cells").alias("weights"),
    )


def with_group_prediction(
    df: DataFrame,
    fits_df: DataFrame,
    features: Sequence[str],
    group_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Score preprocessed rows with their group's :func:`fit_ridge_per_group` fit, dropping rows without one."""
    terms = [
        "weights[0]",
        *[
            f"weights[{index}] * `{name}`"
            for index, name in enumerate(features, start=1)
        ],
    ]
    return (
        join_lookup(df, fits_df, group_cols, "inner")
        .withColumn(output_col, F.expr(" + ".join(terms)))
        .drop("weights")
    )


def cross_product_matrix(
    df: DataFrame, left: Sequence[str], right: Sequence[str]
) -> np.ndarray:
    """Return the matrix of products of each ``left`` and ``right`` SQL expression, summed over all rows."""
    return np.array(
        [row.sums for row in sorted(_cross_product_rows(df, left, right).collect())]
    )


def _cross_product_rows(
    df: DataFrame,
    left: Sequence[str],
    right: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return each group's :func:`cross_product_matrix` row by row, with the index in ``line`` and values in ``sums``."""
    factors = ", ".join(f"double({expression})" for expression in left)
    values = [
        f"double({expression}) AS value_{index}"
        for index, expression in enumerate(right)
    ]
    sums = ", ".join(f"sum(factor * value_{index})" for index in range(len(right)))
    return (
        df.selectExpr(*group_cols, f"array({factors}) AS factors", *values)
        .selectExpr("*", "posexplode_outer(factors) AS (line, factor)")
        .groupBy(*group_cols, "line")
        .agg(F.expr(f"array({sums}) AS sums"))
    )


def _solve_active_set(
    xtx: np.ndarray, xty: np.ndarray, coefs: np.ndarray, alpha: float
) -> None:
    """Update ``coefs`` in place to the lasso minimum for their signs, removing any that reach 0 from the active set."""
    while coefs.any():
        active = np.flatnonzero(coefs)
        active_xtx = xtx[np.ix_(active, active)]
        neg_gradient = (xty - xtx @ coefs - alpha * np.sign(coefs))[active]
        # Along a collinear direction the step is very large, and is truncated where the first coefficient reaches 0.
        step = np.linalg.solve(
            active_xtx + COLLINEARITY_TOLERANCE * np.diag(np.diag(active_xtx)),
            neg_gradient,
        )
        shrinkage = -step / coefs[active]
        coefs[active] += step / max(shrinkage.max(), 1)
        if shrinkage.max() < 1:
            return
        coefs[active[shrinkage.argmax()]] = 0


def _build_sql_model(select_expr: str) -> PipelineModel:
    return PipelineModel(
        [SQLTransformer(statement=f"SELECT *, {select_expr} FROM __THIS__")]
    )

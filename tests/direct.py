"""In-memory NumPy reference models. Each fit returns the intercept followed by the coefficients."""

import numpy as np


def predict(weights, x):
    return weights[0] + np.asarray(x, float) @ weights[1:]


def least_squares(x, y):
    x, y = np.asarray(x, float), np.asarray(y, float)
    centred = x - x[0] - (x - x[0]).mean(axis=0)
    return _with_intercept(x, y, np.linalg.lstsq(centred, y - y.mean(), rcond=1e-13)[0])


def ridge(x, y):
    x, y = np.asarray(x, float), np.asarray(y, float)
    augmented_x = np.vstack([x - x.mean(axis=0), np.eye(x.shape[1])])
    return _with_intercept(
        x,
        y,
        np.linalg.lstsq(augmented_x, np.append(y - y.mean(), np.zeros(x.shape[1])))[0],
    )


def logistic(x, y):
    x = np.column_stack([np.ones(len(x)), x])
    y = np.asarray(y, int)
    sample_weights = (len(y) / 2 / np.bincount(y))[y]
    penalty = np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        probs = 1 / (1 + np.exp(-x @ weights))
        hessian = x.T * (sample_weights * probs * (1 - probs)) @ x + penalty
        weights += np.linalg.solve(
            hessian, x.T @ (sample_weights * (y - probs)) - penalty @ weights
        )
    return weights


def probability(weights, x):
    return 1 / (1 + np.exp(-predict(weights, x)))


def lasso_kkt_violation(x, y, weights, alpha=0.05):
    """Return the largest violation of the lasso KKT conditions, scaled by feature standard deviation."""
    x = np.asarray(x, float)
    residuals = np.asarray(y, float) - predict(weights, x)
    neg_grad = (x - x.mean(axis=0)).T @ residuals / len(x)
    violations = np.where(
        weights[1:] == 0,
        np.abs(neg_grad) - alpha,
        np.abs(neg_grad - alpha * np.sign(weights[1:])),
    )
    return max(abs(residuals.mean()), (violations / np.maximum(x.std(axis=0), 1)).max())


def _with_intercept(x, y, coefficients):
    return np.append(y.mean() - x.mean(axis=0) @ coefficients, coefficients)

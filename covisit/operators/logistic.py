"""Logistic regression with the same L2 penalty on every weight.

MLlib neither penalises the intercept nor fits a constant feature in its place. With a handful of
features, Newton's method needs only a few aggregations, each returning a few dozen values.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

MAX_STEPS = 100


def _evaluate_objective(
    examples: DataFrame, features: Sequence[str], weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the L2-penalised loss, its gradient and its Hessian."""
    weights_expr = f"array({', '.join(f'{weight!r}D' for weight in weights.tolist())})"
    margin_expr = " + ".join(
        f"{name} * weights[{i}]" for i, name in enumerate(features)
    )
    terms = [
        "greatest(z, 0) + log1p(exp(-abs(z))) - label * z",
        *(f"(p - label) * {name}" for name in features),
        *(f"p * (1 - p) * {a} * {b}" for a in features for b in features),
    ]
    # Pass the weights as a column rather than as inline literals, so every iteration reuses the
    # same generated code.
    sums = (
        examples.selectExpr("*", f"explode(array({weights_expr})) AS weights")
        .selectExpr("*", f"{margin_expr} AS z", "1 / (1 + exp(-z)) AS p")
        .selectExpr(*(f"coalesce(sum({term}), 0D)" for term in terms))
        .first()
    )
    n = len(features)
    loss, gradient, hessian = np.split(np.array(sums), [1, n + 1])
    return (
        loss[0] + weights @ weights / 2,
        gradient + weights,
        hessian.reshape(n, n) + np.eye(n),
    )


def fit_logistic(
    examples: DataFrame, features: Sequence[str], tolerance: float = 1e-4
) -> dict[str, float]:
    """Return the weights that minimise the total logistic loss plus half their squared L2 norm.

    `examples` is a materialized DataFrame with a 0/1 `label` and a double column for each feature.
    """
    weights = step = np.zeros(len(features))
    best_loss = np.inf
    for _ in range(MAX_STEPS):
        loss, gradient, hessian = _evaluate_objective(
            examples, features, weights + step
        )
        if loss > best_loss:
            step = step / 2
        else:
            weights = weights + step
            best_loss = loss
            step = -np.linalg.solve(hessian, gradient)
        if np.abs(step).max() < tolerance:
            return dict(zip(features, (weights + step).tolist()))
    raise ArithmeticError(f"the weights did not converge in {MAX_STEPS} steps")

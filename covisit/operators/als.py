"""Alternating least squares (ALS) for implicit feedback (Hu, Koren and Volinsky, 2008).

The loss weights the squared error of a visit `1 + EXTRA_WEIGHT` times as much as that of a
non-visit. MLlib's ALS sends the factors of all of an item's visitors to one task, which causes skew
for heavily promoted projects. Here, each shard computes a partial sum of the item's normal equations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame

from covisit.operators.lanczos import ROUGH, compute_singular_vectors
from covisit.operators.svd import FACTOR_SCHEMA
from covisit.operators.visit_matrix import RowMap, VisitMatrix, identity_response
from covisit.session import create_small_df
from covisit.settings import FACTOR_RANK

USER_FACTOR_SCHEMA = "user_id string, factors array<double>"

EXTRA_WEIGHT = 10.0
MAX_SWEEPS = 100
_RIDGE = 1e-9


@dataclass(frozen=True)
class _LeastSquaresSolver:
    """Solves for user or item factors, given `gram`, the Gram matrix of the other side's factors."""

    gram: np.ndarray

    def solve(self, sums: np.ndarray) -> np.ndarray:
        """Solve the normal equations for each row. Rows must start with the summed `_moments` of their visits."""
        rank = len(self.gram)
        normal_matrices = self.gram + EXTRA_WEIGHT * _unpack_symmetric(
            sums[:, rank:], rank
        )
        normal_matrices += _RIDGE * np.trace(self.gram) * np.eye(rank)
        return np.linalg.solve(
            normal_matrices, (1 + EXTRA_WEIGHT) * sums[:, :rank, None]
        )[..., 0]


def _moments(factors: np.ndarray) -> np.ndarray:
    """Concatenate each row x with the upper triangle of its outer product xx'."""
    row_idx, col_idx = np.triu_indices(factors.shape[1])
    return np.hstack([factors, factors[:, row_idx] * factors[:, col_idx]])


def _unpack_symmetric(triangles: np.ndarray, rank: int) -> np.ndarray:
    row_idx, col_idx = np.triu_indices(rank)
    packed_idx = np.empty((rank, rank), int)
    packed_idx[row_idx, col_idx] = packed_idx[col_idx, row_idx] = np.arange(
        len(row_idx)
    )
    return triangles[..., packed_idx]


@dataclass(frozen=True)
class _Sweep:
    """One ALS iteration: fit user factors to the item factors `items(X)`, then sum user moments per item."""

    items: RowMap
    users: _LeastSquaresSolver

    def send(self, rows: np.ndarray) -> np.ndarray:
        """Return the item moments, plus a column of ones for counting each user's items."""
        return np.hstack([_moments(self.items(rows)), np.ones((len(rows), 1))])

    def respond(self, sums: np.ndarray) -> np.ndarray:
        """Return user moments, plus second moments divided by item count so each user counts once across items."""
        moments = _moments(self.users.solve(sums))
        return np.hstack([moments, moments[:, len(self.users.gram) :] / sums[:, -1:]])

    def user_gram(self, moment_sums: np.ndarray) -> np.ndarray:
        """Return these items' contribution to the upper triangle of the user Gram matrix."""
        rank = len(self.users.gram)
        return moment_sums[:, -(rank * (rank + 1) // 2) :].sum(axis=0)


def fit_implicit_als(
    visits: DataFrame, rank: int = FACTOR_RANK, tolerance: float = 0.005
) -> tuple[DataFrame, DataFrame]:
    """Fit implicit ALS and return the `(user_id, factors)` and `(city, project, factors)` DataFrames.

    Initializes from the singular vectors and stops once an iteration reduces the loss by less than
    `tolerance` times the loss of all-zero factors.
    """
    spark = visits.sparkSession
    with VisitMatrix(visits) as matrix:
        if not matrix.n_visits:
            return create_small_df(spark, [], USER_FACTOR_SCHEMA), create_small_df(
                spark, [], FACTOR_SCHEMA
            )
        vectors, sweep = _start(matrix, rank)
        explained = 0.0
        for _ in range(MAX_SWEEPS):
            vectors, user_gram = matrix.sweep(
                vectors,
                sweep.send,
                sweep.respond,
                lambda _, sums: sums,
                sweep.user_gram,
            )
            prev_explained = explained
            sweep, explained = _fit_items(
                matrix, vectors, _unpack_symmetric(user_gram, rank)
            )
            if explained - prev_explained < tolerance:
                item_vectors = matrix.settled(vectors, sweep.items)
                user_factors = matrix.user_factors(
                    item_vectors,
                    _Sweep(identity_response, sweep.users).send,
                    sweep.users.solve,
                )
                return user_factors, matrix.item_factors(item_vectors)
    raise ArithmeticError(f"the factors did not settle in {MAX_SWEEPS} sweeps")


def _start(matrix: VisitMatrix, rank: int) -> tuple[RDD, _Sweep]:
    """Initialize item factors from approximate singular vectors, zero-padded to `rank` if needed."""
    vectors, coefficients, singular_values = compute_singular_vectors(
        matrix, rank, ROUGH
    )
    padded = np.pad(coefficients, ((0, 0), (0, rank - len(singular_values))))
    gram = np.diag(np.arange(rank) < len(singular_values)).astype(float)
    return vectors, _Sweep(lambda rows: rows @ padded, _LeastSquaresSolver(gram))


def _fit_items(
    matrix: VisitMatrix, moment_sums: RDD, user_gram: np.ndarray
) -> tuple[_Sweep, float]:
    """Fit item factors from summed user moments. Return the next sweep and the fraction of loss explained."""
    rank = len(user_gram)
    solve_items = _LeastSquaresSolver(user_gram).solve

    def compute_gram_and_score_sum(rows: np.ndarray) -> np.ndarray:
        factors = solve_items(rows)
        return np.append(factors.T @ factors, (factors * rows[:, :rank]).sum())

    # At the optimum, loss = (loss of all-zero factors) * (1 - mean visit score).
    totals = matrix.total(moment_sums, compute_gram_and_score_sum)
    return (
        _Sweep(solve_items, _LeastSquaresSolver(totals[:-1].reshape(rank, rank))),
        totals[-1] / matrix.n_visits,
    )

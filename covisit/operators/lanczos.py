"""Compute the leading right singular vectors of the visit matrix A as eigenvectors of A'A.

Uses block Lanczos with thick restarts (Wu and Simon, 2000; Zhou and Saad, 2008). MLlib's
`computeSVD` keeps all factors in one process and scans the data once per vector. Here the factors
stay distributed, each pass advances a whole block of vectors, and only their small Gram matrix is
collected to the driver.

After a pass, each item's row is `[current Ritz vectors | new block | A'A new block]`. The first two
parts form the *basis* for the next Ritz vectors.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from covisit.operators.visit_matrix import VisitMatrix, identity_response

logger = logging.getLogger(__name__)


class ConvergenceCriteria(NamedTuple):
    """Stopping criteria: each residual |A'Av - s^2 v| must be at most `tolerance` times the eigengap.

    The gap is measured from s^2 to the first excluded eigenvalue, so `tolerance` bounds the error of
    factor scores. It is clamped to at least `least_gap` times s^2 so that tied eigenvalues converge.
    """

    tolerance: float
    least_gap: float = 1.0


CONVERGED = ConvergenceCriteria(1e-10, least_gap=0.01)
# A singular value's error is roughly the square of its vector's error, so values need fewer passes.
VALUES_ONLY = ConvergenceCriteria(1e-6)
ROUGH = ConvergenceCriteria(0.03)

MAX_PASSES = 300

# Extra vectors per block beyond the requested rank. They save passes but add work to each one.
OVERSAMPLING_VECTORS = 15

# Relative to the largest eigenvalue: the residual attributable to rounding, and the threshold for 0.
_ROUNDING_TOLERANCE = 1e-13
_ZERO_EIGENVALUE_TOLERANCE = 1e-12


def compute_singular_vectors(
    matrix: VisitMatrix, rank: int, criteria: ConvergenceCriteria
) -> tuple[RDD, np.ndarray, np.ndarray]:
    """Return item vectors X, coefficients C such that XC gives the factors, and the singular values."""
    width = rank + OVERSAMPLING_VECTORS
    vectors, estimate = _iterate_until_converged(
        matrix,
        matrix.placed(matrix.random_vectors(width)),
        np.eye(width),
        rank,
        criteria,
    )
    if estimate.is_drowned(rank, criteria):
        # The first pass mixes the dominant vector into all others, and its rounding errors persist.
        # Restarting from vectors that are already separated removes those errors.
        vectors, estimate = _iterate_until_converged(
            matrix, vectors, estimate.best[:, :width], rank, criteria
        )
    return vectors, estimate.best[:, :rank], estimate.singular_values[:rank]


def _iterate_until_converged(
    matrix: VisitMatrix,
    vectors: RDD,
    initial_block: np.ndarray,
    rank: int,
    criteria: ConvergenceCriteria,
) -> tuple[RDD, _RitzEstimate]:
    estimate = _RitzEstimate(
        np.zeros(0), np.zeros(0), best=initial_block[:, :0], next_block=initial_block
    )
    for n_passes in range(1, MAX_PASSES + 1):
        vectors, gram = _run_pass(matrix, vectors, estimate.best, estimate.next_block)
        previous = estimate
        estimate = estimate.improved(gram)
        if estimate.is_final(rank, criteria, previous):
            logger.info("decomposition settled after %d passes", n_passes)
            return vectors, estimate
    raise ArithmeticError(f"the decomposition did not converge in {MAX_PASSES} passes")


def _run_pass(
    matrix: VisitMatrix, vectors: RDD, ritz_coeffs: np.ndarray, next_block: np.ndarray
) -> tuple[RDD, np.ndarray]:
    """Run one Lanczos pass and return the updated item rows and the Gram matrix of their columns."""
    return matrix.sweep(
        vectors,
        send=lambda rows: rows @ next_block,
        respond=identity_response,
        update=lambda rows, products: np.hstack(
            [rows @ ritz_coeffs, rows @ next_block, products]
        ),
        measure=lambda rows: rows.T @ rows,
    )


@dataclass(frozen=True)
class _RitzEstimate:
    """Approximate eigenpairs and their residuals after a pass.

    Multiplying the item rows by `best` gives the Ritz vectors for `eigenvalues`. Multiplying them
    by `next_block` gives the next search directions.
    """

    eigenvalues: np.ndarray
    residuals: np.ndarray
    best: np.ndarray
    next_block: np.ndarray

    @property
    def singular_values(self) -> np.ndarray:
        is_positive = (
            self.eigenvalues
            > _ZERO_EIGENVALUE_TOLERANCE * self.eigenvalues.max(initial=0)
        )
        return np.sqrt(np.where(is_positive, self.eigenvalues, 0))

    def improved(self, gram: np.ndarray) -> _RitzEstimate:
        """Apply a Rayleigh-Ritz step using the Gram matrix from the next pass."""
        n_retained = len(self.eigenvalues)
        width = self.next_block.shape[1]
        n_basis = n_retained + width
        gram = gram.reshape(n_basis + width, -1)
        basis_gram = gram[:n_basis, :n_basis]
        coupling = gram[:n_basis, n_basis:]
        product_gram = gram[n_basis:, n_basis:]

        # Project A'A onto the basis; the leading eigenvectors give the Ritz vector coefficients.
        projected = np.diag(np.pad(self.eigenvalues, (0, width)))
        projected[:, n_retained:], projected[n_retained:] = coupling, coupling.T
        basis = _orthonormalizer(basis_gram)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ projected @ basis)
        eigenvalues = eigenvalues[::-1][: 2 * width]
        ritz_coeffs = (basis @ eigenvectors)[:, ::-1][:, : 2 * width]

        # The next block is the component of the products orthogonal to the basis. Directions below the
        # rounding error of their own products are not fully normalized, so the next step drops them.
        projection_coeffs = basis @ basis.T @ coupling
        scale = np.maximum(np.sqrt(np.diag(product_gram)), 1e-7 * eigenvalues[0])[
            :, None
        ]
        squared_norms, directions = np.linalg.eigh(
            (product_gram - coupling.T @ projection_coeffs) / scale / scale.T
        )
        norms = np.sqrt(np.maximum(squared_norms, _ROUNDING_TOLERANCE))
        return _RitzEstimate(
            eigenvalues=eigenvalues,
            residuals=np.linalg.norm(
                (scale * directions * norms).T @ ritz_coeffs[n_retained:], axis=0
            ),
            best=np.pad(ritz_coeffs, ((0, width), (0, 0))),
            next_block=np.vstack([-projection_coeffs, np.eye(width)])
            @ (directions / norms / scale),
        )

    def _allowed(self, rank: int, criteria: ConvergenceCriteria) -> np.ndarray:
        """Return the residual tolerance of each leading vector, or 0 if its singular value is 0."""
        eigenvalues = self.singular_values**2
        gaps = eigenvalues[:rank] - eigenvalues[rank:].max(initial=0)
        return criteria.tolerance * np.maximum(
            gaps, criteria.least_gap * eigenvalues[:rank]
        )

    def _excess(self, rank: int, criteria: ConvergenceCriteria) -> float:
        tolerances = self._allowed(rank, criteria)
        return (self.residuals[:rank][tolerances > 0] / tolerances[tolerances > 0]).max(
            initial=0
        )

    def is_final(
        self, rank: int, criteria: ConvergenceCriteria, previous: _RitzEstimate
    ) -> bool:
        """Return whether the residuals meet the criteria or have stalled at the level of rounding error."""
        within_tolerance = self.residuals[:rank] <= np.maximum(
            self._allowed(rank, criteria), _ROUNDING_TOLERANCE * self.eigenvalues[0]
        )
        is_improving = (
            1 < self._excess(rank, criteria) < 0.9 * previous._excess(rank, criteria)
        )
        return bool(within_tolerance.all()) and not is_improving

    def is_drowned(self, rank: int, criteria: ConvergenceCriteria) -> bool:
        """Return whether rounding error from the largest eigenvalue may exceed a smaller one's tolerance."""
        eigenvalues = self.singular_values[:rank] ** 2
        return bool(
            _ROUNDING_TOLERANCE * eigenvalues[0]
            > criteria.tolerance * eigenvalues[eigenvalues > 0][-1]
        )


def _orthonormalizer(gram: np.ndarray) -> np.ndarray:
    """Return coefficients that orthonormalize columns with this Gram matrix, dropping dependent ones."""
    norms = np.sqrt(np.diag(gram))
    scale = (norms > 1e-6) / np.maximum(norms, 1e-6)
    eigenvalues, eigenvectors = np.linalg.eigh(gram * np.outer(scale, scale))
    is_independent = eigenvalues > 1e-8
    whitening = eigenvectors[:, is_independent] / np.sqrt(eigenvalues[is_independent])
    # Rotate to triangular form so that a dominant first column stays separate from the others.
    return scale[:, None] * np.linalg.qr(whitening.T, mode="r").T

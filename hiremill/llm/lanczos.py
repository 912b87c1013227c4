"""Truncated SVD of a tall matrix using Golub-Kahan-Lanczos bidiagonalisation.

The recurrence from Golub and Kahan, "Calculating the singular values and pseudo-inverse of a matrix"
(1965), alternates two matrix-vector products, with full reorthogonalisation of both bases:

    alpha[j] u[j]    = X v[j]  - beta[j-1] u[j-1]
    beta[j]  v[j+1]  = X'u[j]  - alpha[j]  v[j]

The singular values of the small bidiagonal matrix of alphas and betas converge to those of X. This module
stores only the right vectors ``v`` (one entry per column). The left vectors ``u`` (one entry per row) are
stored with the matrix rows.
"""

from typing import NamedTuple, Protocol

import numpy as np

# A singular value has converged once its relative residual is within this tolerance.
_CONVERGENCE_TOLERANCE = 1e-15
# Norms below this fraction of the matrix norm are treated as rounding error.
_NOISE_TOLERANCE = 1e-13


class TallMatrix(Protocol):
    width: int
    norm: float

    def restart(self) -> None:
        """Discard all left Lanczos vectors."""

    def step(self, right: np.ndarray, beta: float) -> tuple[float, np.ndarray]:
        """Append the left vector ``u`` corresponding to ``right``, and return ``alpha`` and ``alpha X'u``."""


class SVDResult(NamedTuple):
    """Singular ``values`` in descending order, with the right singular ``vectors`` as rows."""

    values: np.ndarray
    vectors: np.ndarray


def compute_truncated_svd(matrix: TallMatrix, k: int, seed: int = 0) -> SVDResult:
    """Return the ``k`` largest non-zero singular values, with multiplicity, and their right singular vectors.

    A single start vector cannot detect repeated singular values. The iteration therefore restarts orthogonally
    to the vectors found so far, unless the unexplained norm is too small to contain a missed value.
    """
    rng = np.random.default_rng(seed)
    noise_floor = _NOISE_TOLERANCE * matrix.norm
    result = SVDResult(np.empty(0), np.empty((0, matrix.width)))
    while matrix.norm > 0 and len(result.values) < matrix.width:
        candidates, is_complete = _bidiagonalize(
            matrix, rng.standard_normal(matrix.width), result, k
        )
        cutoff = result.values[-1] if len(result.values) == k else 0
        above_cutoff = candidates.values > cutoff + noise_floor
        values, vectors = (
            np.concatenate([old, new[above_cutoff]])
            for old, new in zip(result, candidates)
        )
        top_indices = np.argsort(-values, kind="stable")[:k]
        result = SVDResult(values[top_indices], vectors[top_indices])
        if is_complete or not above_cutoff.any():
            break
    return result


def _bidiagonalize(
    matrix: TallMatrix, start_vector: np.ndarray, locked: SVDResult, k: int
) -> tuple[SVDResult, bool]:
    """Bidiagonalise orthogonally to the ``locked`` vectors until all candidates for the top ``k`` have converged.

    Also return whether it is guaranteed that no singular value was missed.
    """
    matrix.restart()
    noise_floor = _NOISE_TOLERANCE * matrix.norm
    n_free_dims = matrix.width - len(locked.values)
    start_vector = _orthogonalize(start_vector, locked.vectors)
    right_basis = [start_vector / np.linalg.norm(start_vector)]
    alphas = []
    betas = []
    beta = 0.0
    while True:
        alpha, product = matrix.step(right_basis[-1], beta)
        alphas.append(alpha)
        residual = _orthogonalize(product, np.vstack([locked.vectors, *right_basis]))
        beta = np.linalg.norm(residual) / alpha if alpha > noise_floor else 0.0

        left_rotation, values, right_rotation = np.linalg.svd(
            np.diag(alphas) + np.diag(betas, 1)
        )
        ranks = np.arange(len(values)) + np.searchsorted(-locked.values, -values)
        n_wanted = max(np.count_nonzero(ranks < k), 1)
        is_exhausted = beta <= noise_floor or len(right_basis) == n_free_dims
        has_converged = (
            beta * np.abs(left_rotation[-1, :n_wanted])
            <= _CONVERGENCE_TOLERANCE * values[:n_wanted]
        ).all()
        unexplained_sq_norm = (
            matrix.norm**2 - locked.values @ locked.values - values @ values
        )
        is_complete = len(right_basis) == n_free_dims or (
            ranks[n_wanted - 1] >= k - 1
            and unexplained_sq_norm + noise_floor * matrix.norm
            < values[n_wanted - 1] ** 2
        )
        # Once the basis spans half of the free dimensions, completing it takes fewer steps than a restart.
        if (
            is_exhausted
            or has_converged
            and (is_complete or 2 * len(right_basis) < n_free_dims)
        ):
            return (
                SVDResult(
                    values[:n_wanted], right_rotation[:n_wanted] @ np.array(right_basis)
                ),
                is_complete,
            )
        betas.append(beta)
        right_basis.append(residual / (alpha * beta))


def _orthogonalize(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthogonalise ``vector`` against ``basis``. Two Gram-Schmidt passes leave only rounding error."""
    for _ in range(2):
        vector = vector - basis @ vector @ basis
    return vector

"""Symmetric eigendecomposition, computed in float32 and refined to double precision using matrix products.

The refinement follows Ogita and Aishima, "Iterative refinement for symmetric eigenvalue decomposition", parts I
(2018) and II (2019). Each iteration roughly doubles the number of correct digits. It cannot separate eigenvalues
that are closer than the current error, so each such cluster is solved as a smaller subproblem, shifted to zero so
that its relative gaps are large.
"""

from __future__ import annotations

import numpy as np

_MAX_STEPS = 10
# Eigenvalues form a cluster if their gap is below this multiple of the largest error in the rotated matrix.
_CLUSTER_MARGIN = 100
_EPSILON = np.finfo(np.float64).eps


def eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues in descending order and the unit eigenvectors as columns.

    Each vector's sign is chosen so that its largest-magnitude entry is positive.
    """
    vectors = _eigenvectors(matrix)
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    vectors = vectors * np.sign(
        vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))]
    )
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def _eigenvectors(matrix: np.ndarray) -> np.ndarray:
    identity = np.eye(len(matrix))
    if not _max_off_diagonal(matrix):
        return identity
    # Shifting and scaling preserve the eigenvectors and leave more float32 precision for separating them.
    normalized = matrix - np.trace(matrix) / len(matrix) * identity
    normalized = normalized / np.abs(normalized).max()
    return refine_eigenvectors(
        normalized, np.linalg.eigh(normalized.astype(np.float32)).eigenvectors
    )


def _max_off_diagonal(matrix: np.ndarray) -> float:
    return np.abs(matrix - np.diag(np.diag(matrix))).max()


def refine_eigenvectors(matrix: np.ndarray, initial_vectors: np.ndarray) -> np.ndarray:
    """Refine a full set of approximate eigenvectors. Raises ``ArithmeticError`` if too inaccurate to converge."""
    vectors = initial_vectors.astype(np.float64)
    identity = np.eye(len(matrix))
    rel_tol = 8 * len(matrix) * _EPSILON
    for _ in range(_MAX_STEPS):
        ortho_error = identity - vectors.T @ vectors
        rotated = _symmetrize(vectors.T @ matrix @ vectors)
        values = np.diag(rotated) / (1 - np.diag(ortho_error))
        abs_tol = rel_tol * np.abs(values).max()
        if (
            np.abs(ortho_error).max() <= rel_tol
            and _max_off_diagonal(rotated) <= abs_tol
        ):
            return vectors

        errors = rotated + ortho_error * values
        gaps = values - values[:, None]
        gap_threshold = _CLUSTER_MARGIN * max(_max_off_diagonal(errors), abs_tol)
        # Pairs within a cluster, or with only rounding error left, are orthogonalized but not rotated.
        should_rotate = (np.abs(gaps) > gap_threshold) & (
            np.maximum(np.abs(errors), np.abs(errors.T)) > abs_tol / 4
        )
        vectors = vectors + vectors @ np.divide(
            errors, gaps, out=ortho_error / 2, where=should_rotate
        )
        for cluster in _cluster_eigenvalues(values, gap_threshold):
            vectors[:, cluster] = _solve_cluster(
                matrix, vectors[:, cluster], values[cluster].mean(), abs_tol / 4
            )
    raise ArithmeticError("The eigenvectors do not converge.")


def _symmetrize(matrix: np.ndarray) -> np.ndarray:
    return (matrix + matrix.T) / 2


def _cluster_eigenvalues(values: np.ndarray, gap_threshold: float) -> list[np.ndarray]:
    """Return the indices of each group of two or more values linked by gaps of at most ``gap_threshold``."""
    order = np.argsort(values)
    groups = np.split(order, np.flatnonzero(np.diff(values[order]) > gap_threshold) + 1)
    return [group for group in groups if len(group) > 1]


def _solve_cluster(
    matrix: np.ndarray, basis: np.ndarray, shift: float, abs_tol: float
) -> np.ndarray:
    """Rotate a basis of the cluster's subspace into eigenvectors. If its eigenvalues are equal, any basis is valid."""
    shifted = _symmetrize(basis.T @ (matrix @ basis - shift * basis))
    return (
        basis @ _eigenvectors(shifted)
        if _max_off_diagonal(shifted) > abs_tol
        else basis
    )

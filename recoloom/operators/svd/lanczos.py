"""Block Lanczos iteration with thick restarts for the leading eigenvectors of a Gram matrix G = A'A.

This module only handles matrices of a few hundred rows and columns. Operations that scale with the data are
delegated to the :class:`Basis`, and each iteration costs one Spark pass over A.
"""

import logging
from typing import Protocol

import numpy as np

logger = logging.getLogger(__name__)

MAX_BLOCKS = 5

# The iteration has stalled after this many consecutive passes without smaller residuals or larger eigenvalues.
MAX_STALLED_ITERATIONS = 20

# Convergence threshold for an eigenpair's residual, relative to its eigenvalue.
TOLERANCE = 5e-3

# Relative rounding error of an inner product.
NOISE_FLOOR = 1e-14


class Basis(Protocol):
    """A tall-and-skinny matrix T with one row per column of A."""

    width: int

    def extended(self, start: int) -> "Basis":
        """Return T with the columns ``G @ T[:, start:]`` appended."""

    def inner(self, start: int) -> np.ndarray:
        """Return the inner products ``T' @ T[:, start:]``."""

    def recombined(self, start: int, weights: np.ndarray) -> "Basis":
        """Return ``T[:, :start]`` with the columns ``T @ weights`` appended."""


def leading_eigenvectors(basis: Basis, count: int) -> tuple[np.ndarray, Basis]:
    """Compute the ``count`` largest eigenpairs of G from a random basis with at least ``count`` columns.

    There is no iteration limit. If progress stalls, raise ``ArithmeticError`` rather than return unconverged vectors.
    """
    basis = _orthonormalize(basis, 0, basis.inner(0))
    block_size = basis.width
    projected, history = np.zeros((0, 0)), []
    while True:
        start, prev_width = len(projected), basis.width
        extended = basis.extended(start)
        inner_products = extended.inner(prev_width)
        projected = np.hstack(
            [
                np.pad(projected, ((0, prev_width - start), (0, 0))),
                inner_products[:prev_width],
            ]
        )
        values, vectors = np.linalg.eigh(projected, UPLO="U")
        values, vectors = values[::-1], vectors[:, ::-1]
        residual_ratio = _worst_residual(
            values[:count], vectors[start:, :count], inner_products, prev_width
        )
        history.append((residual_ratio, values[count - 1]))
        if residual_ratio <= 1:
            break
        if _has_stalled(history):
            raise ArithmeticError(
                f"residuals are stuck at {residual_ratio:.3g} times the tolerance"
            )
        basis = _orthonormalize(extended, prev_width, inner_products)
        num_added = basis.width - prev_width
        if not num_added:
            break
        if basis.width > MAX_BLOCKS * block_size:
            restart_width = 2 * block_size
            weights = np.pad(vectors[:, :restart_width], (0, num_added))
            weights[prev_width:, restart_width:] = np.eye(num_added)
            basis = basis.recombined(0, weights)
            projected = np.diag(values[:restart_width])
    logger.info("found %d components in %d passes", count, len(history))
    return np.maximum(values[:count], 0.0), basis.recombined(0, vectors[:, :count])


def _residual_gram(
    inner_products: np.ndarray, prev_width: int
) -> tuple[np.ndarray, float]:
    """Return the new columns' Gram matrix with the first ``prev_width`` columns projected out, and its rounding error."""
    overlap = inner_products[:prev_width]
    gram = inner_products[prev_width:]
    return (
        gram - overlap.T @ overlap,
        NOISE_FLOOR * np.trace(gram) + np.finfo(float).tiny,
    )


def _worst_residual(
    values: np.ndarray,
    last_block: np.ndarray,
    inner_products: np.ndarray,
    prev_width: int,
) -> float:
    """Return the largest ratio of an eigenpair's residual to its tolerance."""
    residual_gram, noise = _residual_gram(inner_products, prev_width)
    squared_residuals = np.sum(
        last_block * (residual_gram @ last_block + noise * last_block), axis=0
    )
    return np.max(
        np.sqrt(squared_residuals.clip(min=0))
        / np.abs(TOLERANCE * values + NOISE_FLOOR * values[0])
    )


def _has_stalled(history: list[tuple[float, float]]) -> bool:
    if len(history) <= MAX_STALLED_ITERATIONS:
        return False
    residuals, min_eigenvalues = np.transpose(history)
    residual_improved = (
        residuals[-MAX_STALLED_ITERATIONS:].min()
        < 0.99 * residuals[:-MAX_STALLED_ITERATIONS].min()
    )
    return not (
        residual_improved
        or min_eigenvalues[-1]
        > (1 + TOLERANCE**2) * abs(min_eigenvalues[:-MAX_STALLED_ITERATIONS]).max()
    )


def _orthonormalize(basis: Basis, prev_width: int, inner_products: np.ndarray) -> Basis:
    """Orthonormalize the columns after the first ``prev_width`` against all others, dropping linearly dependent ones.

    A Gram matrix can't resolve directions with very small norms, so the first sweep only rescales them; any still
    negligible in the second are noise. Without reorthogonalization, rounding errors would accumulate across passes.
    """
    for sweep in range(3):
        if sweep:
            inner_products = basis.inner(prev_width)
        residual_gram, noise = _residual_gram(inner_products, prev_width)
        eigenvalues, eigenvectors = np.linalg.eigh(residual_gram)
        keep_mask = eigenvalues > (1e-11 if sweep else -np.inf)
        scaling = eigenvectors[:, keep_mask] / np.sqrt(
            np.maximum(eigenvalues[keep_mask], noise)
        )
        basis = basis.recombined(
            prev_width, np.vstack([-inner_products[:prev_width] @ scaling, scaling])
        )
        if not keep_mask.any() or (
            sweep and eigenvalues[keep_mask].min() > 1e8 * noise
        ):
            break
    return basis

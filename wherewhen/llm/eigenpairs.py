"""Matrix-free block Jacobi-Davidson solver for the leading eigenpairs of a symmetric matrix.

See Sleijpen and van der Vorst (1996), and Paige and Saunders (1975) for MINRES. Each matrix product is a
full table scan and costs about the same for one vector as for several, so the MINRES steps are batched
across a whole block of correction equations.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Multiplies the matrix by a block of column vectors.
MatrixProduct = Callable[[np.ndarray], np.ndarray]

# A unit vector extends a basis only if the norm of its orthogonal component exceeds this threshold.
MIN_ORTHOGONAL_NORM = 1e-8


class Eigenpairs(NamedTuple):
    """Eigenvalues in descending order, unit eigenvectors as columns, and each pair's residual norm when it was locked."""

    values: np.ndarray
    vectors: np.ndarray
    residuals: np.ndarray


class JacobiDavidson(NamedTuple):
    """A block Jacobi-Davidson solver and its settings.

    A block holds the requested pairs plus `guard_vectors` more, so that clustered eigenvalues do not slow convergence.
    The search space grows to at most `basis_blocks` blocks, then restarts from the leading half of its Ritz vectors.
    """

    guard_vectors: int = 8
    basis_blocks: int = 4
    inner_steps: int = 4
    max_iterations: int = 500
    seed: int = 42

    def solve(self, matmul: MatrixProduct, dimensions: int, k: int) -> Eigenpairs:
        """Return the `k` largest eigenpairs, locking each once its residual is within a product's rounding error."""
        k, block_size = min(k, dimensions), k + self.guard_vectors
        tolerance = 8 * np.finfo(float).eps * np.sqrt(dimensions)
        locked = Eigenpairs(np.empty(0), np.empty((dimensions, 0)), np.empty(0))
        basis = images = np.empty((dimensions, 0))
        if not k:
            return locked
        new_vectors = _orthonormalize_candidates(
            np.random.default_rng(self.seed).normal(size=(dimensions, block_size)),
            basis,
            block_size,
        )
        for _ in range(self.max_iterations):
            values, basis, images = _rayleigh_ritz(
                np.hstack([basis, new_vectors]),
                np.hstack([images, matmul(new_vectors)]),
            )
            residuals = _project_out(
                images - basis * values, np.hstack([locked.vectors, basis])
            )
            norms = np.linalg.norm(residuals, axis=0)
            scale = np.abs(np.append(locked.values, values)).max()
            n_converged = np.append(
                norms[: k - len(locked.values)] <= tolerance * scale, False
            ).argmin()
            locked = Eigenpairs(
                *map(
                    np.hstack,
                    zip(
                        locked,
                        (
                            values[:n_converged],
                            basis[:, :n_converged],
                            norms[:n_converged],
                        ),
                    ),
                )
            )
            if len(locked.values) == k:
                order = np.argsort(-locked.values, kind="stable")
                return Eigenpairs(
                    locked.values[order],
                    locked.vectors[:, order],
                    locked.residuals[order],
                )

            active = slice(n_converged, n_converged + block_size)
            # Far from convergence, shifting past the Ritz value avoids converging to interior eigenvalues.
            shifts = values[active] + norms[active]
            deflation_basis = np.hstack([locked.vectors, basis[:, active]])
            corrections = self._corrections(
                matmul, deflation_basis, shifts, residuals[:, active]
            )
            needs_restart = (
                len(values) - n_converged + block_size > self.basis_blocks * block_size
            )
            retained = slice(
                n_converged,
                (
                    n_converged + max(1, self.basis_blocks // 2) * block_size
                    if needs_restart
                    else None
                ),
            )
            basis = basis[:, retained]
            images = images[:, retained]
            candidates = np.hstack([corrections, residuals[:, active]])
            new_vectors = _orthonormalize_candidates(
                candidates, np.hstack([locked.vectors, basis]), block_size
            )
        raise ArithmeticError(
            f"The eigenpairs did not converge in {self.max_iterations} iterations"
        )

    def _corrections(
        self,
        matmul: MatrixProduct,
        basis: np.ndarray,
        shifts: np.ndarray,
        residuals: np.ndarray,
    ) -> np.ndarray:
        """Approximately solve P (A - shift) P t = -residual for each column, where P projects out `basis`."""
        return minres(
            lambda block: _project_out(matmul(block) - block * shifts, basis),
            -residuals,
            self.inner_steps,
        )


def minres(matmul: MatrixProduct, rhs: np.ndarray, steps: int) -> np.ndarray:
    """Run up to `steps` MINRES iterations on each column of `rhs`. Each column may have its own symmetric matrix."""
    residual = rhs_norm = np.linalg.norm(rhs, axis=0)
    lanczos = _safe_divide(rhs, rhs_norm)
    solution = direction = prev_direction = prev_lanczos = np.zeros_like(rhs)
    cosine = 1.0
    prev_cosine = 1.0
    sine = 0.0
    prev_sine = 0.0
    beta = 0.0
    for _ in range(steps):
        if (np.abs(residual) <= MIN_ORTHOGONAL_NORM * rhs_norm).all():
            break
        image = matmul(lanczos) - beta * prev_lanczos
        alpha = (lanczos * image).sum(axis=0)
        image -= alpha * lanczos
        next_beta = np.linalg.norm(image, axis=0)

        # Apply the two previous Givens rotations and a new one to triangularise the new column of the Lanczos matrix.
        rotated = cosine * alpha - prev_cosine * sine * beta
        superdiag = sine * alpha + prev_cosine * cosine * beta
        second_superdiag = prev_sine * beta
        pivot = np.hypot(rotated, next_beta)
        prev_cosine = cosine
        prev_sine = sine
        cosine = _safe_divide(rotated, pivot)
        sine = _safe_divide(next_beta, pivot)

        next_direction = _safe_divide(
            lanczos - superdiag * direction - second_superdiag * prev_direction, pivot
        )
        solution = solution + cosine * residual * next_direction
        residual = -sine * residual
        prev_direction = direction
        direction = next_direction
        prev_lanczos = lanczos
        lanczos = _safe_divide(image, next_beta)
        beta = next_beta
    return solution


def _rayleigh_ritz(
    basis: np.ndarray, images: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the Ritz values of an orthonormal basis in descending order, the Ritz vectors, and their matrix products."""
    projected = basis.T @ images
    values, rotation = np.linalg.eigh(-(projected + projected.T) / 2)
    return -values, basis @ rotation, images @ rotation


def _orthonormalize_candidates(
    candidates: np.ndarray, basis: np.ndarray, max_vectors: int
) -> np.ndarray:
    """Orthonormalise the candidates against the basis and return the first `max_vectors` linearly independent ones."""
    extended = basis
    for candidate in _safe_divide(candidates, np.linalg.norm(candidates, axis=0)).T:
        orthogonal = _project_out(_project_out(candidate, extended), extended)
        if (
            norm := np.linalg.norm(orthogonal)
        ) > MIN_ORTHOGONAL_NORM and extended.shape[1] < basis.shape[1] + max_vectors:
            extended = np.column_stack([extended, orthogonal / norm])
    return extended[:, basis.shape[1] :]


def _project_out(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    return block - basis @ (basis.T @ block)


def _safe_divide(values: np.ndarray, divisors: np.ndarray) -> np.ndarray:
    """Divide elementwise, returning 0 where the divisor is 0 so that converged columns stay unchanged."""
    return values / np.where(divisors == 0, np.inf, divisors)

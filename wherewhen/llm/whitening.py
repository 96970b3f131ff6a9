"""PCA whitening: project embeddings onto their leading principal components, each scaled to unit variance.

The covariance matrix is never materialised. Spark multiplies it by a few vectors at a time by summing
(x - mean) ((x - mean) . v) over all rows, and `eigenpairs` computes the components from these products.
The data shuffled and collected per pass is linear in the dimension and independent of the row count.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from wherewhen.llm.eigenpairs import JacobiDavidson
from wherewhen.llm.vectors import Vectors, pad_matrix, is_valid_vector, vector_matrix
from wherewhen.runtime import cached

# Variances below this fraction of the largest are indistinguishable from rounding error.
MIN_VARIANCE = 1e-11


class Whitening(NamedTuple):
    """Fitted mean, components as unit-norm rows, their variances in descending order, and the total variance."""

    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def project(self, matrix: np.ndarray) -> np.ndarray:
        """Return whitened coordinates. Unlike `matmul`, `einsum` gives bit-identical results for identical rows."""
        centred = pad_matrix(matrix, len(self.mean)) - self.mean
        return np.einsum("rd,cd->rc", centred, self.components) / np.sqrt(
            self.variances
        )

    def restore(self, coordinates: np.ndarray) -> np.ndarray:
        """Invert `project`, returning the vectors closest to the mean that have these whitened coordinates."""
        return self.mean + np.einsum(
            "rc,cd->rd", coordinates * np.sqrt(self.variances), self.components
        )


def fit_whitening(
    vectors: Vectors, components: int, solver: JacobiDavidson = JacobiDavidson()
) -> Whitening:
    """Fit a whitening model on all vectors, including duplicates, using the population covariance.

    Zero-variance directions cannot be scaled to 1 and are dropped, so rank-deficient input can give fewer
    components, and empty or constant input gives none. Tied variances get an arbitrary orthonormal basis of their
    eigenspace. Each component's largest-magnitude element is positive. Short vectors are zero-padded.
    """
    size, width = vectors.size, vectors.width
    if not width:
        return Whitening(np.empty(0), np.empty((0, 0)), np.empty(0), 0.0)
    with cached(vectors.blocks):
        approx_mean = _moments(vectors, np.zeros(width))[0] / size
        # The second pass corrects the first pass's rounding error, so identical vectors have exactly zero variance.
        correction, mean_squares = _moments(vectors, approx_mean) / size
        mean = approx_mean + correction
        total_variance = float((mean_squares - np.square(correction)).sum())
        eigvals, eigvecs, _ = solver.solve(
            partial(_covariance_product, vectors, mean), width, components
        )
    has_variance = eigvals > MIN_VARIANCE * eigvals.max(initial=0)
    signs = np.sign(eigvecs[np.abs(eigvecs).argmax(axis=0), np.arange(len(eigvals))])
    return Whitening(
        mean, (eigvecs * signs).T[has_variance], eigvals[has_variance], total_variance
    )


def whitened(vector: Column, model: Whitening) -> Column:
    """Return a vector's whitened coordinates, or null if it is null or has a null or non-finite element."""
    return _map_valid_vectors(vector, len(model.mean), model.project)


def unwhiten(coordinates: Column, model: Whitening) -> Column:
    """Invert `whitened`, with the same null handling. Information outside the retained components is not recovered."""
    return _map_valid_vectors(coordinates, len(model.variances), model.restore)


def identity_error(vectors: Vectors, model: Whitening) -> float:
    """Return the maximum absolute difference between the covariance of all whitened vectors and the identity matrix."""
    num_components = len(model.variances)
    if not num_components or not vectors.size:
        return 0.0

    def block_moments(matrix: np.ndarray) -> np.ndarray:
        coordinates = model.project(matrix)
        return np.vstack([coordinates.sum(axis=0), coordinates.T @ coordinates])

    moments = (
        vectors.sum(block_moments, np.zeros((num_components + 1, num_components)))
        / vectors.size
    )
    return float(
        np.abs(
            moments[1:] - np.outer(moments[0], moments[0]) - np.eye(num_components)
        ).max()
    )


def _map_valid_vectors(
    vector: Column, width: int, transform: Callable[[np.ndarray], np.ndarray]
) -> Column:
    @F.arrow_udf("array<double>")
    def map_vectors(vectors: pa.Array) -> pa.Array:
        results = transform(vector_matrix(vectors, width))
        offsets = pa.array(np.arange(len(vectors) + 1) * results.shape[1], pa.int32())
        return pa.ListArray.from_arrays(
            offsets, results.ravel(), mask=vectors.is_null()
        )

    return map_vectors(F.when(is_valid_vector(vector), vector))


def _moments(vectors: Vectors, centre: np.ndarray) -> np.ndarray:
    """Return the per-dimension sum and sum of squares of the deviations from `centre`."""

    def block_moments(matrix: np.ndarray) -> np.ndarray:
        centred = matrix - centre
        return np.stack([centred.sum(axis=0), np.square(centred).sum(axis=0)])

    return vectors.sum(block_moments, np.zeros((2, len(centre))))


def _covariance_product(
    vectors: Vectors, mean: np.ndarray, block: np.ndarray
) -> np.ndarray:
    def partial_product(matrix: np.ndarray) -> np.ndarray:
        centred = matrix - mean
        return centred.T @ (centred @ block)

    return vectors.sum(partial_product, np.zeros(block.shape)) / vectors.size

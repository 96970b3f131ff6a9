"""Compress integer vectors to one byte per subvector with product quantisation (Jégou et al., 2011).

Each vector is split into equal-length subvectors, and each subvector is replaced by the index of the nearest
centroid in its codebook, found with a `Gnat`. Codebooks are fitted on all rows with Lloyd's algorithm: each
iteration assigns subvectors to centroids in one pass and then aggregates their sums. All arithmetic is integer,
so results do not depend on partitioning. Use `vectors.quantize` to convert floating-point vectors first.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wherewhen.functions.basics import collection_literal
from wherewhen.llm.gnat import Gnat, NearestNeighbourResult
from wherewhen.llm.texts import from_byte_buffer
from wherewhen.llm.vectors import Vectors, pad_matrix, is_valid_vector, vector_matrix
from wherewhen.runtime import cached

MOST_ENTRIES = 256

# Approximate cost of a tree search per vector, relative to a matrix-vector product.
SEARCH_EFFORT = 32


class Codebooks(NamedTuple):
    """One codebook per subspace: `entries[part, index]` is an integer centroid, and `trees[part]` its search tree."""

    entries: np.ndarray
    trees: list[Gnat]

    @classmethod
    def of(cls, entries: np.ndarray) -> "Codebooks":
        return cls(
            entries, [Gnat.of(centroids) for centroids in entries if len(centroids)]
        )

    @property
    def width(self) -> int:
        """The dimension of a full vector."""
        return self.entries.shape[0] * self.entries.shape[2]

    def cut(self, matrix: np.ndarray) -> np.ndarray:
        """Split vectors into subvectors, indexed by subspace and then by row."""
        return _split_subvectors(pad_matrix(matrix, self.width), len(self.entries))

    def search(self, parts: np.ndarray) -> list[NearestNeighbourResult]:
        """Find the nearest centroid of every subvector, returning one result per subspace."""
        return [
            tree.nearest(subvectors)
            for tree, subvectors in zip(self.trees, parts, strict=True)
        ]

    def member_sums(self, matrix: np.ndarray) -> np.ndarray:
        """Sum the subvectors assigned to each centroid in each subspace, with their count as the last element."""
        parts = self.cut(matrix)
        sums = np.zeros(np.add(self.entries.shape, (0, 0, 1)), np.int64)
        for part_sums, subvectors, nearest in zip(sums, parts, self.search(parts)):
            np.add.at(
                part_sums,
                nearest.index,
                np.column_stack([subvectors, np.ones(len(subvectors), np.int64)]),
            )
        return sums


def fit_codebooks(
    df: DataFrame,
    vector: Column,
    order: Column,
    parts: int = 4,
    entries: int = MOST_ENTRIES,
    rounds: int = 4,
) -> Codebooks:
    """Fit codebooks with k-means, seeded with the first `entries` vectors by `order`. Cluster means are floored.

    Null vectors and vectors containing nulls are skipped. Duplicate rows each count. Ties in `order` are broken by
    the vector, and nulls sort last. Empty clusters keep their centroid. Fewer rows than `entries` give a smaller
    codebook, and empty input gives an empty one. Vectors are zero-padded to the maximum length, rounded up to
    a multiple of `parts`. Raises `ValueError` if values are too large for exact 64-bit distances.
    """
    if not 1 <= entries <= MOST_ENTRIES:
        raise ValueError(f"A codebook has from 1 to {MOST_ENTRIES} entries")
    vectors = Vectors.of(df, vector, SEARCH_EFFORT)
    subvector_width = math.ceil(vectors.width / parts)
    _check_distance_overflow(vectors.largest, parts * subvector_width)
    ranked = df.select(order.alias("rank"), vector.alias("vector")).filter(
        is_valid_vector(F.col("vector"))
    )
    seed_rows = (
        ranked.orderBy(F.asc_nulls_last("rank"), "vector").limit(entries).collect()
    )
    seeds = vector_matrix(
        pa.array([row.vector for row in seed_rows], pa.list_(pa.int64())),
        parts * subvector_width,
    )
    codebooks = Codebooks.of(_split_subvectors(seeds, parts))
    with cached(vectors.blocks):
        for _ in range(rounds):
            sums = vectors.sum(
                codebooks.member_sums,
                np.zeros((parts, len(seed_rows), subvector_width + 1), np.int64),
            )
            totals, counts = sums[..., :-1], sums[..., -1:]
            codebooks = Codebooks.of(
                np.where(counts > 0, totals // np.maximum(counts, 1), codebooks.entries)
            )
    return codebooks


def encode_vector(vector: Column, codebooks: Codebooks) -> Column:
    """Return a struct of the `code` (one byte per subvector) and the squared `error`. Ties go to the lower index.

    The result is null if the vector is null or contains a null, or if the codebooks are empty.
    """
    schema = "code binary, error bigint"

    @F.arrow_udf(schema)
    def encode(vectors: pa.Array) -> pa.Array:
        neighbours = codebooks.search(
            codebooks.cut(vector_matrix(vectors, codebooks.width))
        )
        indexes = np.column_stack([nearest.index for nearest in neighbours]).astype(
            np.uint8
        )
        codes = from_byte_buffer(
            indexes.ravel(), np.arange(len(vectors) + 1) * len(neighbours), pa.binary()
        )
        errors = pa.array(sum(nearest.square for nearest in neighbours))
        return pa.StructArray.from_arrays(
            [codes, errors], ["code", "error"], mask=vectors.is_null()
        )

    return (
        encode(F.when(is_valid_vector(vector), vector))
        if codebooks.trees
        else F.lit(None).cast(f"struct<{schema}>")
    )


def decode_vector(code: Column, codebooks: Codebooks) -> Column:
    """Reconstruct a vector by concatenating the centroids that its code refers to."""
    centroids = collection_literal(
        codebooks.entries.tolist(), "array<array<array<bigint>>>"
    )
    indexes = [
        F.conv(F.hex(F.substring(code, part + 1, 1)), 16, 10).cast("int")
        for part in range(len(codebooks.entries))
    ]
    return F.concat(
        *(F.get(centroids[part], index) for part, index in enumerate(indexes))
    )


def _split_subvectors(matrix: np.ndarray, parts: int) -> np.ndarray:
    matrix, (num_rows, width) = matrix.astype(np.int64, casting="safe"), matrix.shape
    _check_distance_overflow(
        max(float(matrix.max(initial=0)), -float(matrix.min(initial=0))), width
    )
    return np.ascontiguousarray(
        matrix.reshape(num_rows, parts, width // parts).swapaxes(0, 1)
    )


def _check_distance_overflow(max_abs: float, width: int) -> None:
    if width * (2 * max_abs) ** 2 >= 2.0**63:
        raise ValueError(
            f"Entries of up to {max_abs:g} are too large for exact distances: use a coarser grid"
        )

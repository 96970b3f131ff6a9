"""Utilities for embedding vector columns and for converting their batches to matrices."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wherewhen.functions.basics import filter_without_pushdown
from wherewhen.operators.blocks import from_bytes, summed, to_bytes
from wherewhen.runtime import column_names, pin, compute_task_count

# Vector elements per task. The minimum amortises startup overhead for a task that only multiplies its vectors.
FEWEST_TASK_ENTRIES = 2_000_000
MOST_TASK_ENTRIES = 16_000_000

BLOCK_ENTRIES = 1 << 19
BLOCK_SCHEMA = "matrix binary, size bigint, width bigint, largest double"


class Vectors(NamedTuple):
    """Vectors pinned for repeated passes, with their count, maximum length, and maximum absolute value.

    Each row of `blocks` is a serialised matrix of up to about `BLOCK_ENTRIES` elements in the narrowest lossless dtype.
    A pass therefore copies only a byte or two per integer, and Spark avoids per-element conversion.
    """

    blocks: DataFrame
    size: int
    width: int
    largest: float

    @classmethod
    def of(cls, rows: DataFrame, vector: Column, cost_factor: int = 1) -> "Vectors":
        """Pack valid vectors into blocks, partitioned for passes costing `cost_factor` times a matrix product."""
        valid_df = filter_without_pushdown(
            rows.select(vector.alias("vector")), is_valid_vector(F.col("vector"))
        )
        pinned = pin(valid_df.mapInArrow(_iter_matrix_blocks, BLOCK_SCHEMA))
        size, width, max_abs = (
            pinned.selectExpr("sum(size)", "max(width)", "max(largest)")
            .fillna(0)
            .first()
        )
        num_tasks = compute_task_count(
            rows.sparkSession,
            size * width,
            FEWEST_TASK_ENTRIES // cost_factor,
            MOST_TASK_ENTRIES,
        )
        blocks = (
            pinned.coalesce(num_tasks)
            if pinned.rdd.getNumPartitions() >= num_tasks
            else pinned.repartition(num_tasks)
        )
        return cls(blocks.select("matrix"), size, width, max_abs)

    def sum(
        self, block_fn: Callable[[np.ndarray], np.ndarray], zero: np.ndarray
    ) -> np.ndarray:
        """Sum `block_fn` over all blocks, each zero-padded to `width`. The result has the shape and dtype of `zero`."""
        width = self.width

        def sum_batch(batch: pa.RecordBatch) -> np.ndarray:
            return sum(
                block_fn(pad_matrix(from_bytes(block.as_py()), width))
                for block in batch["matrix"]
            )

        return summed(self.blocks, sum_batch, zero) if zero.size else zero


def is_valid_vector(vector: Column) -> Column:
    """Return whether the vector is non-null and all its elements are finite numbers. The result is never null."""
    # A null element makes `arrays_overlap` return null, which the null-safe comparison treats as invalid.
    non_finite = F.expr("array(double('nan'), double('inf'), double('-inf'))")
    return F.arrays_overlap(vector.cast("array<double>"), non_finite).eqNullSafe(False)


def quantize(vector: Column, scale: int) -> Column:
    """Convert each element to an integer by multiplying it by `scale` and rounding down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def vector_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padding short or null ones. Raises if any is longer than `width`."""
    values = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    if (lengths == width).all():
        return values.reshape(len(vectors), width)
    _check_vector_length(lengths.max(), width)
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def pad_matrix(matrix: np.ndarray, width: int) -> np.ndarray:
    """Zero-pad a matrix to `width` columns. Raises if it is already wider."""
    _check_vector_length(matrix.shape[1], width)
    return (
        np.pad(matrix, [(0, 0), (0, width - matrix.shape[1])])
        if matrix.shape[1] < width
        else matrix
    )


def _check_vector_length(length: int, width: int) -> None:
    if length > width:
        raise ValueError(
            f"A vector has {length} entries, but the model was fitted on {width}"
        )


def _iter_matrix_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        width = int(batch["vector"].value_lengths().to_numpy().max(initial=0))
        rows_per_block = BLOCK_ENTRIES // max(1, width) + 1
        for start in range(0, len(batch), rows_per_block):
            matrix = vector_matrix(
                batch["vector"][start : start + rows_per_block], width
            )
            min_value = matrix.min(initial=0).item()
            max_value = matrix.max(initial=0).item()
            if matrix.dtype.kind == "i":
                matrix = matrix.astype(
                    np.min_scalar_type(min(min_value, -1 - max_value))
                )
            row = (
                to_bytes(matrix),
                len(matrix),
                width,
                float(max(max_value, -min_value)),
            )
            yield pa.record_batch(
                [[value] for value in row], column_names(BLOCK_SCHEMA)
            )

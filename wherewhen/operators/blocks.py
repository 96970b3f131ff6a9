"""Helpers for converting Arrow batches to NumPy arrays within tasks and aggregating them."""

import io
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def to_bytes(array: np.ndarray) -> bytes:
    """Serialize an array for storage in a binary column."""
    buffer = io.BytesIO()
    np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()


def from_bytes(data: bytes) -> np.ndarray:
    """Deserialize an array written by `to_bytes`."""
    return np.load(io.BytesIO(data), allow_pickle=False)


def downcast_counts(counts: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest dtype that can hold them."""
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def as_matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Convert non-null numeric columns to a matrix with one row per record."""
    return np.column_stack([column.to_numpy() for column in batch.columns])


def lists_to_matrix(list_array: pa.ListArray, width: int) -> np.ndarray:
    """Convert Arrow lists of length `width` to a matrix with one row per list."""
    return list_array.flatten().to_numpy().reshape(-1, width)


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def sum_by_group(
    group_ids: np.ndarray, columns: Iterable[np.ndarray | None], num_groups: int
) -> np.ndarray:
    """Sum each column by group, returning one row per group. Pass None as a column to get row counts."""
    return np.column_stack(
        [np.bincount(group_ids, column, num_groups) for column in columns]
    )


def splitmix64(bits: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finalizer (Steele et al., 2014)."""
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> 31)


def summed(
    rows: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray], zero: np.ndarray
) -> np.ndarray:
    """Sum `measure` over all batches of `rows`, returning an array with the shape and dtype of `zero`.

    Each task emits its partial sum as (slot, value) rows, which Spark then aggregates.
    """
    shape, dtype = zero.shape, zero.dtype

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(map(measure, batches), np.zeros(shape, dtype)).ravel()
        yield pa.record_batch(
            {
                "slot": np.flatnonzero(partial_sum),
                "value": partial_sum[partial_sum != 0],
            }
        )

    partial_sums_df = rows.mapInArrow(
        sum_partition,
        f"slot bigint, value {'bigint' if dtype.kind == 'i' else 'double'}",
    )
    indices, values = partial_sums_df.groupBy("slot").sum("value").toArrow().columns
    total = np.zeros(shape, dtype)
    total.put(indices.to_numpy(), values.to_numpy())
    return total

"""Helpers for processing text columns as Arrow and NumPy arrays in bounded slices."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Matches a word: any run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# A task processes about this many bytes of text at a time, or a single text if that is larger.
SLICE_BYTES = 1 << 20

# Spark sends texts to Python in Arrow batches, and both sides hold several copies of each. The default limit is 64 MB.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * SLICE_BYTES


def sanitize_text(text: Column) -> Column:
    """Convert nulls to empty strings and replace invalid UTF-8 bytes."""
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select the `doc_id` and the full, sanitized `text` of each document."""
    return docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text(F.col("text")).alias("text")
    )


def apply_text_udf(
    func: Callable[[pa.StringArray], pa.Array], return_type: str, text: Column
) -> Column:
    """Apply `func` to slices of a text column as an Arrow UDF. It must return one value per text."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for _, text_slice in iter_text_slices(texts)]
        )

    _limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply_to_slices, return_type)(sanitize_text(text))


def map_texts(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Iterator], schema: str
) -> DataFrame:
    """Run `mapInArrow` with a batch size limit suited to rows that contain full texts."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def iter_text_slices(texts: pa.Array) -> Iterator[tuple[slice, pa.StringArray]]:
    """Yield the row range and texts of consecutive slices of about `SLICE_BYTES` each."""
    texts = texts.cast(pa.string())
    split_points = (
        np.flatnonzero(np.diff(to_byte_buffer(texts)[1][:-1] // SLICE_BYTES)) + 1
    )
    for start, stop in pairwise([0, *split_points.tolist(), len(texts)]):
        yield slice(start, stop), texts[start:stop]


def to_byte_buffer(
    values: pa.StringArray | pa.BinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values, and each value's start offset followed by the final end offset."""
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array that shares memory with `data`. Inverse of `to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def split_words(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, pa.StringArray]:
    """Split on ASCII whitespace and return each word's text index, its vocabulary index, and the vocabulary."""
    word_lists = pc.ascii_split_whitespace(texts)
    is_non_empty = pc.not_equal(word_lists.flatten(), "")
    words = word_lists.flatten().filter(is_non_empty).dictionary_encode()
    return (
        pc.list_parent_indices(word_lists).filter(is_non_empty).to_numpy(),
        words.indices.to_numpy(),
        words.dictionary,
    )


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in order of first appearance, and each key's index among them."""
    encoded = pa.array(keys).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, for consecutive runs of the given lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size unless already configured. It must stay set because Spark reads it at execution time."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)

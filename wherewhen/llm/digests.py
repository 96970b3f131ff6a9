"""Similarity digests from statistically improbable features (Roussev, 2010).

Each sliding window of bytes is ranked by how rare its entropy is in the corpus. A window that is the
rarest in enough neighbourhoods is selected as a feature. Selection is local, so a passage yields the same
features regardless of its position. Features are inserted into a sequence of small Bloom filters, and two
digests are compared by how far their bit overlap exceeds what is expected by chance.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wherewhen.llm.texts import (
    from_byte_buffer,
    to_byte_buffer,
    map_texts,
    apply_text_udf,
    positions_within_runs,
    iter_text_slices,
    sanitize_text,
)
from wherewhen.operators.blocks import splitmix64

# Entropy is scaled from 0 to 1000. Near-constant windows and tables of distinct bytes make poor features.
MAX_ENTROPY = 1000
VALID_ENTROPY_RANGE = slice(101, 991)
INVALID_ENTROPY = MAX_ENTROPY + 1

FILTER_BITS = 2048
MAX_FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5

# Bit overlap counts only beyond this many standard deviations above the overlap expected by chance.
NOISE_FLOOR_STDDEVS = 4

# Windows are ranked in chunks that fit in the CPU cache, and filter pairs are compared in batches.
CHUNK_BYTES = 1 << 16
POSITION_BITS = 20
PAIRS_PER_BATCH = 1 << 14


@dataclass(frozen=True)
class EntropyRanks:
    """Entropy ranks for a `window` size, rarest first. Digests are comparable only if built with the same ranks."""

    window: int
    ranks: tuple[int, ...]


def fit_entropy_ranks(docs: DataFrame, window: int = 32) -> EntropyRanks:
    """Rank entropy values by their frequency over all windows of `text`. Ties rank the higher entropy first.

    A 32-byte window suits documents of a few sentences; a 64-byte window halves the digest size. Duplicate
    rows are counted each time. For an empty table, all entropy values tie.
    """
    if window not in (16, 32, 64, 128):
        raise ValueError("The window must have 16, 32, 64 or 128 bytes")

    def count_entropies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histogram = np.zeros(INVALID_ENTROPY + 1, np.int64)
        for batch in batches:
            for _, texts in iter_text_slices(batch["text"]):
                histogram += np.bincount(
                    window_entropies(*to_byte_buffer(texts), window),
                    minlength=len(histogram),
                )
        yield pa.record_batch(
            {"entropy": np.flatnonzero(histogram), "windows": histogram[histogram > 0]}
        )

    partial_counts = map_texts(
        docs.select(sanitize_text(F.col("text")).alias("text")),
        count_entropies,
        "entropy bigint, windows bigint",
    )
    counts = dict(partial_counts.groupBy("entropy").sum("windows").collect())
    by_frequency = sorted(
        range(INVALID_ENTROPY)[VALID_ENTROPY_RANGE],
        key=lambda entropy: (counts.get(entropy, 0), -entropy),
    )
    ranks = np.full(INVALID_ENTROPY + 1, INVALID_ENTROPY)
    ranks[by_frequency] = np.arange(len(by_frequency))
    return EntropyRanks(window, tuple(ranks.tolist()))


def digest(text: Column, entropy_ranks: EntropyRanks) -> Column:
    """Compute a text's digest as a binary value of concatenated 256-byte Bloom filters. Equal texts have equal digests.

    A text that is too short or too uniform to yield features is hashed as a single feature. Null is treated as empty.
    The digest grows with the text and is never truncated. It does not depend on any other row or column.
    """
    return apply_text_udf(
        lambda texts: _compute_digests(texts, entropy_ranks), "binary", text
    )


def digest_documents(
    docs: DataFrame, entropy_ranks: EntropyRanks | None = None
) -> DataFrame:
    """Add or replace the `digest` column. If `entropy_ranks` is not given, it is fitted on `docs`."""
    return docs.withColumn(
        "digest", digest(F.col("text"), entropy_ranks or fit_entropy_ranks(docs))
    )


def digest_similarity(left: Column, right: Column) -> Column:
    """Score the smaller digest's containment in the larger, from 0 (chance level) to 1 (full). Null if either is null.

    Each filter is scored against its best match in the other digest and weighted by its number of set bits. Runtime
    is proportional to the product of the two lengths, and is about half a second for two 8 MB texts.
    """

    def compare_batch(left_digests: pa.Array, right_digests: pa.Array) -> pa.Array:
        pairs = zip(left_digests.to_pylist(), right_digests.to_pylist())
        return pa.array(
            [None if None in pair else compare_digests(*pair) for pair in pairs],
            pa.float64(),
        )

    return F.arrow_udf(compare_batch, "double")(left, right)


def compare_digests(left: bytes, right: bytes) -> float:
    """Compute `digest_similarity` for two in-memory digests."""
    if left == right:
        return 1.0
    filter_arrays = [
        np.frombuffer(raw, np.uint64).reshape(-1, FILTER_BITS // 64)
        for raw in sorted((left, right))
    ]
    with_popcounts = [
        (filters, np.bitwise_count(filters).sum(axis=1, dtype=float))
        for filters in filter_arrays
    ]
    (small, small_bits), (large, large_bits) = sorted(
        with_popcounts, key=lambda entry: entry[1].sum()
    )
    weighted_score = 0.0
    batch_size = PAIRS_PER_BATCH // len(large) + 1
    for start in range(0, len(small), batch_size):
        batch_bits = small_bits[start : start + batch_size, None]
        overlap = np.bitwise_count(small[start : start + batch_size, None] & large).sum(
            axis=2
        )
        expected = batch_bits * large_bits / FILTER_BITS
        variance = (
            expected * (1 - batch_bits / FILTER_BITS) * (1 - large_bits / FILTER_BITS)
        )
        noise_floor = expected + NOISE_FLOOR_STDDEVS * np.sqrt(variance)
        excess = np.where(overlap >= BITS_PER_FEATURE, overlap - noise_floor, 0).clip(0)
        weighted_score += (
            excess / np.maximum(np.minimum(batch_bits, large_bits) - noise_floor, 1)
        ).max(axis=1) @ batch_bits[:, 0]
    return min(1.0, weighted_score / small_bits.sum())


def window_entropies(data: np.ndarray, offsets: np.ndarray, window: int) -> np.ndarray:
    """Return the scaled entropy of the window starting at each byte, or `INVALID_ENTROPY` if it overruns its text.

    Sliding the window changes only two byte counts, so the entropies are a cumulative sum of integer deltas.
    """
    probs = np.arange(1, window + 1) / window
    terms = np.append(
        0, np.rint(-probs * np.log2(probs) / np.log2(window) * MAX_ENTROPY * 1024)
    ).astype(np.int32)
    term_deltas = np.diff(terms)
    entropies = np.empty(len(data), np.uint16)
    for start in range(0, len(data) - window + 1, CHUNK_BYTES):
        chunk = data[start : start + CHUNK_BYTES + window - 1]
        matches_ahead, matches_behind = np.zeros((2, len(chunk)), np.uint8)
        for lag in range(1, window):
            matches = (chunk[lag:] == chunk[:-lag]).view(np.uint8)
            matches_ahead[:-lag] += matches
            matches_behind[lag:] += matches
        deltas = term_deltas.take(matches_behind[window:]) - term_deltas.take(
            matches_ahead[:-window]
        )
        initial = terms[np.bincount(chunk[:window])].sum(dtype=np.int32)
        entropies[start : start + len(deltas) + 1] = (
            np.cumsum(np.append(initial, deltas), dtype=np.int32) >> 10
        )
    tail_lengths = np.minimum(np.diff(offsets), window - 1)
    entropies[
        np.repeat(offsets[1:] - tail_lengths, tail_lengths)
        + positions_within_runs(tail_lengths)
    ] = INVALID_ENTROPY
    return entropies


def select_features(ranks: np.ndarray, window: int) -> np.ndarray:
    """Return the positions with the lowest rank (leftmost on ties) in at least a quarter of their `window` neighbourhoods.

    The invalid windows at the end of each text prevent a neighbourhood from spanning two texts.
    """
    padded = np.pad(ranks, window, constant_values=INVALID_ENTROPY)
    min_votes = window // 4
    selected = [np.empty(0, np.int64)]
    for start in range(0, len(ranks), CHUNK_BYTES):
        chunk = padded[start : start + CHUNK_BYTES + 2 * window]
        minima = (chunk.astype(np.int32) << POSITION_BITS) | np.arange(
            len(chunk), dtype=np.int32
        )
        for level in range(window.bit_length() - 1):
            minima = np.minimum(minima[: -(1 << level)], minima[1 << level :])
        shifted = minima[1 : 1 - min_votes]
        packed = shifted[
            (shifted != minima[:-min_votes])
            & (shifted == minima[min_votes:])
            & (shifted < INVALID_ENTROPY << POSITION_BITS)
        ]
        positions = (packed & ((1 << POSITION_BITS) - 1)).astype(np.int64) - window
        selected.append(start + positions[(positions >= 0) & (positions < CHUNK_BYTES)])
    return np.concatenate(selected)


def _compute_digests(texts: pa.StringArray, entropy_ranks: EntropyRanks) -> pa.Array:
    text_ids, hashes = _extract_features(*to_byte_buffer(texts), entropy_ranks)
    feature_counts = np.bincount(text_ids, minlength=len(texts))
    filter_offsets = np.append(
        0, np.cumsum(-(-feature_counts // MAX_FEATURES_PER_FILTER))
    )
    filter_ids = (
        filter_offsets[text_ids]
        + positions_within_runs(feature_counts) // MAX_FEATURES_PER_FILTER
    )
    filters = np.zeros((filter_offsets[-1], FILTER_BITS), bool)
    for _ in range(BITS_PER_FEATURE):
        hashes, bit = np.divmod(hashes, FILTER_BITS)
        filters[filter_ids, bit] = True
    return from_byte_buffer(
        np.packbits(filters), filter_offsets * (FILTER_BITS // 8), pa.binary()
    )


def _extract_features(
    data: np.ndarray, offsets: np.ndarray, entropy_ranks: EntropyRanks
) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's text index and hash, in order and deduplicated per text. Every text has at least one."""
    ranks = np.array(entropy_ranks.ranks, np.uint16)[
        window_entropies(data, offsets, entropy_ranks.window)
    ]
    positions = select_features(ranks, entropy_ranks.window)
    text_ids = np.searchsorted(offsets, positions, "right") - 1
    hashes = np.zeros(len(positions), np.uint64)
    if len(positions):
        for word in (
            sliding_window_view(data, entropy_ranks.window)[positions].view("<u8").T
        ):
            hashes = splitmix64(hashes ^ word)
    unique_indices = np.sort(
        np.unique(hashes + text_ids.astype(np.uint64), return_index=True)[1]
    )
    text_ids = text_ids[unique_indices]
    hashes = hashes[unique_indices]
    featureless_ids = np.flatnonzero(
        np.bincount(text_ids, minlength=len(offsets) - 1) == 0
    )
    fallback_hashes = np.array(
        [
            xxhash.xxh64_intdigest(data[offsets[i] : offsets[i + 1]])
            for i in featureless_ids
        ],
        np.uint64,
    )
    insert_at = np.searchsorted(text_ids, featureless_ids)
    return np.insert(text_ids, insert_at, featureless_ids), np.insert(
        hashes, insert_at, fallback_hashes
    )

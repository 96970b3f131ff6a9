"""Best-two-fit bin packing of documents into training sequences (Friesen and Langston, 1991).

Chunks of equal length are interchangeable, so the whole corpus is packed at once from its length
histogram, which has one count per possible length. This yields a few thousand patterns, each with a
repeat count. Spark then ranks the chunks within each length and joins them to their slots.
"""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wherewhen.functions.basics import collection_literal
from wherewhen.llm.id_ranges import hash_range_bucket
from wherewhen.llm.texts import (
    from_byte_buffer,
    to_byte_buffer,
    select_id_and_text,
    map_texts,
    positions_within_runs,
    iter_text_slices,
)
from wherewhen.llm.tokens import ID_TYPE, Vocabulary
from wherewhen.runtime import create_local_dataframe, pin, get_shuffle_partitions

DEFAULT_SEQUENCE_LENGTH = 2048

SHORT_ID_TYPE = np.dtype("<u2")

# Chunks are ranked in blocks sized so that each shuffle partition gets this many, which reduces skew.
BLOCKS_PER_PARTITION = 16

SLOT_SCHEMA = "slot_length bigint, first_rank bigint, end_rank bigint, copies bigint, first_sequence bigint, at bigint"


class PackingPattern(NamedTuple):
    """A sequence layout, given as the chunk count per length, and the number of sequences that use it."""

    pieces: Counter[int]
    repeats: int


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = DEFAULT_SEQUENCE_LENGTH
) -> DataFrame:
    """Run `chunk_documents`, then `pack_chunks`. Intermediate token ids use two bytes if the vocabulary fits."""
    if vocabulary.id_bits() > 8 * SHORT_ID_TYPE.itemsize:
        return pack_chunks(chunk_documents(docs, vocabulary, capacity), capacity)

    @F.arrow_udf("binary")
    def upcast_ids(ids: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffer(ids.cast(pa.binary()))
        upcast_offsets = offsets // SHORT_ID_TYPE.itemsize * ID_TYPE.itemsize
        return from_byte_buffer(
            data.view(SHORT_ID_TYPE).astype(ID_TYPE), upcast_offsets, pa.binary()
        )

    packed_df = pack_chunks(
        chunk_documents(docs, vocabulary, capacity, SHORT_ID_TYPE), capacity
    )
    return packed_df.withColumn("ids", upcast_ids("ids"))


def chunk_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    id_type: np.dtype = ID_TYPE,
) -> DataFrame:
    """Tokenize and chunk documents, returning `doc_id`, `piece`, `start`, `length` and `ids` for each chunk.

    `id_type` must be wide enough for every token id. Only documents longer than `capacity` tokens are
    split. The first chunk holds the remainder, so all later chunks are full. A null or empty text yields
    one chunk containing only the end token. Every row is treated as a document, even if its id is null or
    duplicated. Other columns are not read, and empty input gives empty output. Duplicate texts in nearby
    rows, such as those produced by dataset mixing, are tokenized only once.
    """
    encode = vocabulary.share(docs.sparkSession)

    def to_binary_array(ids: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
        return from_byte_buffer(
            ids, np.append(0, np.cumsum(lengths)) * id_type.itemsize, pa.binary()
        )

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in iter_text_slices(batch["text"]):
                dict_encoded = texts.dictionary_encode()
                ids, lengths = encode(dict_encoded.dictionary)
                ids, offsets = to_byte_buffer(
                    to_binary_array(ids.astype(id_type), lengths).take(
                        dict_encoded.indices
                    )
                )
                lengths = np.diff(offsets) // id_type.itemsize
                chunk_counts = -(-lengths // capacity)
                doc_index = np.repeat(np.arange(len(texts)), chunk_counts)
                chunk_index = positions_within_runs(chunk_counts)
                chunk_ends = (
                    lengths[doc_index]
                    - (chunk_counts[doc_index] - 1 - chunk_index) * capacity
                )
                chunk_lengths = np.minimum(chunk_ends, capacity)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_index),
                        "piece": chunk_index.astype(np.int32),
                        "start": chunk_ends - chunk_lengths,
                        "length": chunk_lengths,
                        "ids": to_binary_array(ids, chunk_lengths),
                    }
                )

    return map_texts(
        select_id_and_text(docs),
        chunk_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_chunks(
    chunks_df: DataFrame, capacity: int = DEFAULT_SEQUENCE_LENGTH
) -> DataFrame:
    """Assign each row a `sequence_id` and `offset` based on its `length`, which must be from 1 to `capacity`.

    Sequences are numbered from 0 and have no gaps. Chunks of equal length are assigned in row-hash
    order, so the result does not depend on partitioning. Duplicate rows each get their own slot.
    Existing `sequence_id` and `offset` columns are replaced.
    """
    spark = chunks_df.sparkSession
    chunks_df = chunks_df.drop("sequence_id", "offset")
    hashed_df = pin(
        chunks_df.select(
            F.struct("*").alias("row"), "length", F.xxhash64("*").alias("draw")
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    count_by_length = dict(hashed_df.groupBy(valid_length).count().collect())
    if None in count_by_length:
        raise ValueError(
            f"{count_by_length[None]:,} pieces have no length from 1 to {capacity}"
        )
    counts = np.array(
        [count_by_length.get(length, 0) for length in range(capacity + 1)]
    )

    # Safe to broadcast: the number of slots is bounded by the capacity alone; see `best_two_fit`.
    slots_df = F.broadcast(
        create_local_dataframe(
            spark, _iter_pattern_slots(best_two_fit(counts)), SLOT_SCHEMA
        )
    )
    join_condition = F.expr(
        "length = slot_length AND rank >= first_rank AND rank < end_rank"
    )
    assigned_df = _rank_within_length(hashed_df, counts).join(slots_df, join_condition)
    return assigned_df.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div copies AS sequence_id",
        "at + (rank - first_rank) % copies * length AS offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated `ids` and its chunks' `doc_ids` and `offsets` in order."""
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"), F.sum("length").alias("length"))
        .selectExpr(
            "sequence_id",
            "length",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
            "aggregate(parts.ids, X'', (so_far, more) -> concat(so_far, more)) AS ids",
        )
    )


def best_two_fit(counts: np.ndarray) -> Iterator[PackingPattern]:
    """Pack `counts[length]` chunks of each length into sequences of `len(counts) - 1` tokens.

    Each sequence is filled greedily with the longest chunks that fit. If it holds several chunks and is not
    full, its shortest chunk is replaced by the best-fitting pair of unpacked chunks, provided the pair fills
    more space. The pattern is repeated for as long as the same choices would be made. Each pattern at least
    halves the remaining count of some length and leaves it below the capacity, so there are at most
    `capacity * (2 + log2(capacity))` patterns.
    """
    remaining = counts.copy()
    capacity = len(counts) - 1
    while remaining.any():
        greedy, free_space = Counter(), capacity
        max_length = capacity
        while len(
            available_lengths := np.flatnonzero(
                remaining[: min(free_space, max_length) + 1]
            )
        ):
            length = int(available_lengths[-1])
            greedy[length] = min(int(remaining[length]), free_space // length)
            free_space = free_space - greedy[length] * length
            max_length = length - 1
        pattern = greedy
        if free_space and greedy.total() > 1:
            unpacked, shortest = remaining.copy(), min(greedy)
            unpacked[list(greedy)] -= list(greedy.values())
            pair = _best_fit_pair(unpacked, free_space + shortest)
            if sum(pair) > shortest:
                pattern = greedy - Counter([shortest]) + Counter(pair)
        required = greedy | pattern
        repeats = min(
            (int(remaining[length]) - required[length]) // copies + 1
            for length, copies in pattern.items()
        )
        remaining[list(pattern)] -= repeats * np.array(list(pattern.values()))
        yield PackingPattern(pattern, repeats)


def _best_fit_pair(counts: np.ndarray, free_space: int) -> tuple[int, ...]:
    """Return the two available lengths with the largest sum that fits in `free_space`.

    Ties go to the most balanced pair, to conserve short chunks.
    """
    lengths = np.flatnonzero(counts[:free_space])
    shorter = lengths[2 * lengths <= free_space]
    longer = lengths[np.searchsorted(lengths, free_space - shorter, "right") - 1]
    sums = np.where((longer > shorter) | (counts[shorter] > 1), shorter + longer, 0)
    if not sums.any():
        return ()
    best = np.flatnonzero(sums == sums.max())[-1]
    return int(shorter[best]), int(longer[best])


def _iter_pattern_slots(
    patterns: Iterator[PackingPattern],
) -> Iterator[tuple[int, ...]]:
    """Yield a `SLOT_SCHEMA` row per pattern and length, mapping a range of ranks to sequences and offsets."""
    next_rank, first_sequence = Counter(), 0
    for chunk_counts, repeats in patterns:
        offset = 0
        for length, copies in sorted(chunk_counts.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + copies * repeats, copies, first_sequence, offset
            next_rank[length] += copies * repeats
            offset += copies * length
        first_sequence += repeats


def _rank_within_length(df: DataFrame, counts: np.ndarray) -> DataFrame:
    """Add each row's `rank` by `draw` within its length. Lengths with many rows or tokens are ranked in blocks."""
    token_counts = counts * np.arange(len(counts))
    load_fraction = np.maximum(
        counts / max(1, counts.sum()), token_counts / max(1, token_counts.sum())
    )
    blocks_per_length = np.ceil(
        load_fraction * BLOCKS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    ).astype(int)
    num_blocks = F.get(
        collection_literal(blocks_per_length.tolist(), "array<bigint>"),
        F.col("length").cast("int"),
    )
    df = df.withColumn("block", hash_range_bucket(F.col("draw"), num_blocks))
    block_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("block")
    ) - F.col("count")
    # Safe to broadcast: one block per length, plus at most `2 * BLOCKS_PER_PARTITION` per shuffle partition.
    offsets_df = F.broadcast(
        df.groupBy("length", "block")
        .count()
        .select("length", "block", block_offset.alias("before"))
    )
    rank_in_block = (
        F.row_number().over(Window.partitionBy("length", "block").orderBy("draw")) - 1
    )
    return df.join(offsets_df, ["length", "block"]).withColumn(
        "rank", F.col("before") + rank_in_block
    )

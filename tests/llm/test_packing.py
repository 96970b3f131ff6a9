import zlib
from collections import Counter
from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    normalize_rows,
    with_conflicting_columns,
)
from wherewhen.llm.packing import (
    assemble_sequences,
    best_two_fit,
    chunk_documents,
    pack_documents,
    pack_chunks,
)
from wherewhen.llm.queries import packed_pieces, sequence_vocabulary
from wherewhen.runtime import create_local_dataframe


def reference_pack_sequences(lengths, capacity):
    remaining, sequences = sorted(lengths, reverse=True), []
    while remaining:
        sequence = []
        for length in list(remaining):
            if sum(sequence) + length <= capacity:
                sequence.append(length)
                remaining.remove(length)
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if sequence[-1] < sum(pair) <= capacity - sum(sequence[:-1])
        ]
        if len(sequence) > 1 and pairs:
            pair = max(pairs, key=lambda pair: (sum(pair), min(pair)))
            remaining = sorted(
                (
                    Counter(remaining) - Counter(pair) + Counter([sequence.pop()])
                ).elements(),
                reverse=True,
            )
            sequence += pair
        sequences.append(sorted(sequence))
    return sequences


def pack_from_histogram(lengths, capacity):
    patterns = best_two_fit(np.bincount(np.array(lengths, int), minlength=capacity + 1))
    return [
        sorted(pattern.elements())
        for pattern, repeats in patterns
        for _ in range(repeats)
    ]


def reference_chunks(rows, capacity, end_id=0):
    tokenizer = Tokenizer.from_file(sequence_vocabulary().path)
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id], "<u4"
        )
        ends = sorted(range(len(ids), 0, -capacity))
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, chunk_index, start, end - start, ids[start:end].tobytes()


def assert_no_gaps(rows, capacity):
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values(), default=0) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return sequence_lengths


def test_swaps_shortest_chunk_for_a_pair_to_save_a_sequence():
    assert pack_from_histogram([5, 4, 4, 3, 2, 2], 10) == [[2, 3, 5], [2, 4, 4]]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=14), st.integers(1, 5))
def test_histogram_packing_matches_sequential_reference(lengths, copies):
    assert pack_from_histogram(lengths * copies, 30) == reference_pack_sequences(
        lengths * copies, 30
    )


def test_pattern_count_stays_small_for_a_trillion_chunks():
    counts = np.append(0, np.random.default_rng(1).integers(0, 10**10, 256))
    patterns = list(best_two_fit(counts))
    assert len(patterns) < 4 * 256
    assert (
        sum(pattern.total() * repeats for pattern, repeats in patterns) == counts.sum()
    )


def test_chunks_packs_and_assembles_edge_case_rows(odd_docs):
    packed_df = pack_chunks(chunk_documents(odd_docs, sequence_vocabulary(), 500), 500)
    rows = packed_df.collect()
    assert normalize_rows(row[:5] for row in rows) == normalize_rows(
        reference_chunks(EDGE_CASE_ROWS, 500)
    )
    sequence_lengths = assert_no_gaps(rows, 500)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert {
        sequence_id: row.length for sequence_id, row in sequences.items()
    } == sequence_lengths
    assert all(
        sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
        for row in rows
    )


@pytest.mark.parametrize("end_id", [0, 65_535, 65_536])
def test_packs_duplicates_separately_and_preserves_ids_at_16_bit_boundary(
    odd_docs, end_id
):
    duplicated_df = odd_docs.selectExpr("doc_id", "text", "explode(array(1, 2, 3))")
    rows = pack_documents(
        duplicated_df, replace(sequence_vocabulary(), end_id=end_id), 500
    ).collect()
    assert normalize_rows(row[:5] for row in rows) == normalize_rows(
        3 * list(reference_chunks(EDGE_CASE_ROWS, 500, end_id))
    )
    assert_no_gaps(rows, 500)


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    chunks = with_conflicting_columns(spark.range(6_000)).drop("length")
    chunks = chunks.selectExpr("*", "IF(id < 4000, 7, id % 50 + 1) AS length")
    rows = pack_chunks(chunks, 50).collect()
    assert len(assert_no_gaps(rows, 50)) == len(
        pack_from_histogram([row.length for row in rows], 50)
    )
    assert all(
        rows[0][name] == name
        for name in set(CONFLICTING_COLUMNS) - {"length", "offset", "sequence_id"}
    )
    assert sorted(pack_chunks(chunks.repartition(5), 50).collect()) == sorted(rows)


def test_handles_empty_input_and_rejects_invalid_lengths(spark, no_docs):
    assert pack_chunks(chunk_documents(no_docs, sequence_vocabulary())).collect() == []
    assert pack_documents(no_docs, sequence_vocabulary()).collect() == []
    with pytest.raises(ValueError, match="3 pieces"):
        pack_chunks(
            create_local_dataframe(spark, zip([None, 0, 5, 11]), "length int"), 10
        )


def test_sample_documents_pack_into_near_optimal_sequence_count(spark, medium_dir):
    rows = packed_pieces(spark, medium_dir).collect()
    docs = zip(
        *pq.read_table(f"{medium_dir}/documents.parquet", columns=["doc_id", "text"])
        .to_pydict()
        .values()
    )
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in reference_chunks(docs, 2048)
    ]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert len(assert_no_gaps(rows, 2048)) <= sum(row.length for row in rows) / 2048 + 2

import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import with_simulated_executor_loss
from tests.llm.corpus import normalize_rows
from tests.llm.embeddings import (
    INVALID_VECTORS,
    write_embeddings,
    make_edge_case_embeddings,
    load_valid_embeddings,
)
from wherewhen.llm.gnat import Gnat
from wherewhen.llm.queries import embedding_codes
from wherewhen.llm.vector_codes import decode_vector, encode_vector, fit_codebooks
from wherewhen.runtime import create_local_dataframe

LATTICE_POINTS = st.lists(
    st.tuples(*[st.integers(-3, 3)] * 3), min_size=1, max_size=120
)


def pairwise_squared_distances(queries, entries):
    return np.square(queries[:, None] - entries).sum(axis=2)


def brute_force_codes(data_dir):
    ids, vectors, labels = load_valid_embeddings(data_dir, 1024, multiple=4)
    initial_indices = sorted(
        range(len(ids)), key=lambda i: (ids[i] is None, ids[i], vectors[i].tolist())
    )[:256]
    codebook_values, codes, errors = [], [], 0
    for subvectors in np.hsplit(vectors, 4):
        codebook = subvectors[initial_indices]
        for _ in range(4):
            assignments = pairwise_squared_distances(subvectors, codebook).argmin(
                axis=1
            )
            for cluster in set(assignments):
                codebook[cluster] = (
                    subvectors[assignments == cluster].sum(axis=0)
                    // (assignments == cluster).sum()
                )
        sq_distances = pairwise_squared_distances(subvectors, codebook)
        codebook_values = [*codebook_values, *codebook.flat]
        codes = [*codes, sq_distances.argmin(axis=1)]
        errors = errors + sq_distances.min(axis=1)
    error_by_label = Counter()
    for label, error in zip(labels, errors.tolist()):
        error_by_label[label] += error
    checksum = hashlib.sha256(",".join(map(str, codebook_values)).encode()).hexdigest()
    rows = zip(ids, zip(*codes), errors.tolist(), labels)
    return [
        (vec_id, bytes(code).hex(), error, error_by_label[label], checksum)
        for vec_id, code, error, label in rows
    ]


def assert_exact_codes(spark, data_dir):
    rows = embedding_codes(spark, data_dir).collect()
    assert normalize_rows(rows) == normalize_rows(brute_force_codes(data_dir))


@settings(max_examples=150, deadline=None)
@given(
    LATTICE_POINTS,
    LATTICE_POINTS,
    st.integers(2, 9),
    st.sampled_from([1, 7, 9_000_001, 20_000_001, 250_000_001]),
)
def test_gnat_finds_nearest_neighbour_and_breaks_ties_by_lowest_index(
    entries, queries, degree, scale
):
    entries = np.array(entries) * scale
    queries = np.array(queries) * scale
    result = Gnat.of(entries, degree).nearest(queries)
    sq_distances = pairwise_squared_distances(queries, entries)
    assert (result.index == sq_distances.argmin(axis=1)).all() and (
        result.square == sq_distances.min(axis=1)
    ).all()


def test_gnat_compares_distances_exactly_beyond_double_precision():
    entries = np.array([[10**9, 1], [10**9, 0], [-(10**9), 1], [-(10**9), 0]])
    assert Gnat.of(entries, degree=2).nearest(np.zeros((1, 2), int)).index.tolist() == [
        1
    ]


def test_gnat_prunes_most_distance_computations_on_clustered_data():
    rng = np.random.default_rng(1)
    centres = rng.integers(-900, 900, (16, 16))
    entries, queries = (
        centres[np.arange(size) % 16] + rng.integers(-40, 40, (size, 16))
        for size in (256, 500)
    )
    result = Gnat.of(entries).nearest(queries)
    assert (
        result.index == pairwise_squared_distances(queries, entries).argmin(axis=1)
    ).all() and result.measured.max() < 40


def test_sample_embedding_codes_match_brute_force(spark, large_dir):
    assert_exact_codes(spark, large_dir)


def test_edge_case_rows_with_many_tasks_no_broadcast_and_executor_loss(
    spark, tmp_path, monkeypatch
):
    dataframe_cls = type(spark.range(1))
    monkeypatch.setattr("wherewhen.runtime.BROADCAST_BYTES", 0)
    monkeypatch.setattr("wherewhen.llm.vectors.FEWEST_TASK_ENTRIES", 1_000)
    monkeypatch.setattr("wherewhen.llm.vectors.BLOCK_ENTRIES", 200)
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        with_simulated_executor_loss(spark, dataframe_cls.checkpoint),
    )
    assert_exact_codes(spark, write_embeddings(tmp_path, make_edge_case_embeddings()))


@pytest.mark.parametrize(
    "vectors", [[[]], [[0.1, -0.7, 0.3, 0.2, 0.9]] * 3], ids=["empty", "few and uneven"]
)
def test_tiny_table_uses_its_vectors_as_codebook(spark, tmp_path, vectors):
    assert_exact_codes(spark, write_embeddings(tmp_path, list(enumerate(vectors))))


@pytest.mark.parametrize("vectors", [[], INVALID_VECTORS], ids=["none", "unusable"])
def test_returns_no_rows_without_valid_vectors(spark, tmp_path, vectors):
    codes_df = embedding_codes(
        spark, write_embeddings(tmp_path, list(enumerate(vectors)))
    )
    assert codes_df.collect() == [] and dict(codes_df.dtypes)["error"] == "bigint"


def test_error_equals_squared_distance_to_decoded_vector(spark):
    vectors = [
        *np.random.default_rng(4).integers(-99, 99, (400, 6)).tolist(),
        None,
        [1, None] * 3,
    ]
    df = create_local_dataframe(spark, enumerate(vectors), "id int, x array<int>")
    codebooks = fit_codebooks(
        df, F.col("x"), F.col("id"), parts=2, entries=200, rounds=1
    )
    encoded_df = df.withColumn("found", encode_vector(F.col("x"), codebooks)).select(
        "id", "x", "found.*"
    )
    *valid_rows, null_vector_row, null_element_row = sorted(
        encoded_df.withColumn("back", decode_vector(F.col("code"), codebooks)).collect()
    )
    assert all(
        row.error == np.square(np.subtract(row.x, row.back)).sum() for row in valid_rows
    )
    assert null_vector_row[2:] == null_element_row[2:] == (None, None, None)


def test_rejects_values_that_would_overflow(spark, tmp_path):
    with pytest.raises(ValueError, match="too large"):
        embedding_codes(
            spark, write_embeddings(tmp_path, [(1, [0.0] * 4), (2, [-1e30] * 4)])
        )

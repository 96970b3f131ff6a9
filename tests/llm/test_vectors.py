import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.embeddings import INVALID_VECTORS
from wherewhen.llm.vectors import Vectors, pad_matrix, is_valid_vector
from wherewhen.operators.blocks import from_bytes
from wherewhen.runtime import create_local_dataframe


def test_only_finite_vectors_are_valid(spark):
    valid = [[], [0.0], [-0.0, 1e308, 5e-324, 2.0, 3.0]]
    invalid = [*INVALID_VECTORS, [None], [1.0] * 9 + [-np.nan]]
    df = create_local_dataframe(
        spark, enumerate(valid + invalid), "id int, x array<double>"
    ).repartition(2)
    assert sorted(
        row.id for row in df.filter(is_valid_vector(F.col("x"))).collect()
    ) == [0, 1, 2]
    flags = [
        flag
        for _, flag in sorted(df.select("id", is_valid_vector(F.col("x"))).collect())
    ]
    assert flags == [True] * len(valid) + [False] * len(invalid)


def test_each_block_is_downcast_to_smallest_integer_dtype(spark, monkeypatch):
    monkeypatch.setattr("wherewhen.llm.vectors.BLOCK_ENTRIES", 1)
    expected_itemsizes = {
        (-128, 127): 1,
        (0, 128): 2,
        (-129, 0): 2,
        (0, 1 << 15): 4,
        (-(1 << 63), (1 << 63) - 1): 8,
    }
    vectors = Vectors.of(
        create_local_dataframe(
            spark, zip(map(list, expected_itemsizes)), "x array<bigint>"
        ),
        F.col("x"),
    )
    matrices = [from_bytes(row.matrix) for row in vectors.blocks.collect()]
    assert {
        tuple(matrix[0].tolist()): matrix.itemsize for matrix in matrices
    } == expected_itemsizes
    assert vectors[1:] == (5, 2, 2.0**63)


def test_blocks_of_unequal_width_are_zero_padded(spark):
    df = spark.range(1, 7, numPartitions=3).selectExpr(
        "array_repeat(100 * id, int(id)) AS x"
    )
    sums = Vectors.of(df, F.col("x")).sum(
        lambda matrix: matrix.sum(axis=0), np.zeros(6, np.int64)
    )
    assert sums.tolist() == [2100, 2000, 1800, 1500, 1100, 600]
    with pytest.raises(ValueError, match="3 entries"):
        pad_matrix(np.zeros((1, 3)), 2)

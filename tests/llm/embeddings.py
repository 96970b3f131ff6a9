"""Small synthetic embedding tables for tests."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.making import write_tables

CONFLICTING_COLUMNS = [
    "vector",
    "pos",
    "col",
    "code",
    "error",
    "found",
    "uses",
    "salt",
    "rank",
    "n",
    "whitened",
    "a.b `c`",
]
COLUMNS = {
    "vec_id": pa.int64(),
    "embedding": pa.list_(pa.float32()),
    "label": pa.int32(),
}

INVALID_VECTORS = [
    None,
    [0.5, None] * 4,
    [math.nan] * 8,
    [1.0] * 7 + [math.inf],
    [-math.inf] * 8,
]


def make_edge_case_embeddings():
    """Return (vec_id, embedding, label) rows with invalid, empty, short and hot-key vectors, and null/duplicate IDs."""
    rng = np.random.default_rng(3)
    vectors = [
        *rng.normal(5, np.arange(1, 9) / 9, (330, 8)).tolist(),
        *[[0.25] * 8] * 170,
        *INVALID_VECTORS,
        [],
        [1, -0.0],
    ]
    rows = [
        (7 * pos - 90, vectors[i], (None, 1, 1, i)[pos % 4])
        for pos, i in enumerate(rng.permutation(len(vectors)))
    ]
    return [
        *rows,
        *rows[:5],
        (-90, [-1.0] * 8, 2),
        (None, [2.0] * 8, None),
        (None, None, None),
    ]


def write_embeddings(data_dir, rows):
    schema = pa.schema(COLUMNS | dict.fromkeys(CONFLICTING_COLUMNS, pa.string()))
    return write_tables(
        data_dir,
        {
            "embeddings": pa.Table.from_pylist(
                [dict(zip(COLUMNS, row)) for row in rows], schema
            )
        },
    )


def load_valid_embeddings(data_dir, scale, multiple=1):
    """Return the IDs, vectors and labels of valid rows. Vectors are zero-padded to equal length and quantised."""
    rows = [
        row
        for row in pq.read_table(f"{data_dir}/embeddings.parquet").to_pylist()
        if row["embedding"] is not None
    ]
    rows = [row for row in rows if np.isfinite(np.array(row["embedding"], float)).all()]
    dim = math.ceil(max(len(row["embedding"]) for row in rows) / multiple) * multiple
    vectors = [
        [math.floor(scale * x) for x in (row["embedding"] + [0] * dim)[:dim]]
        for row in rows
    ]
    return (
        [row["vec_id"] for row in rows],
        np.array(vectors, np.int64),
        [row["label"] for row in rows],
    )

"""Check that every query returns one row per document for empty, all-null and all-duplicate tables."""

import pyarrow as pa
import pytest

from tests.comparing import running
from tests.llm.corpus import CONFLICTING_COLUMNS
from tests.making import write_tables
from wherewhen.llm import queries

QUERIES = [
    queries.secret_spans,
    queries.packed_token_ids,
    queries.simhash_groups,
    queries.predicted_languages,
    queries.quality_verdicts,
    queries.toxicity_grades,
    queries.sharded_documents,
    queries.packed_pieces,
    queries.source_mix,
    queries.license_labels,
]
TEXT_COLUMNS = ["text", "lang", "source", "a.b `c`", *CONFLICTING_COLUMNS]
DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), **dict.fromkeys(TEXT_COLUMNS, pa.string())}
)
LABELS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "quality": pa.int32(),
        "toxic": pa.int32(),
        "text": pa.string(),
    }
)
TABLES = {
    "empty": [],
    "all null": [{}] * 3,
    "one row many times": [{"doc_id": 1, "text": "a b", "lang": "", "source": ""}] * 50,
}


@pytest.fixture(scope="module", params=TABLES)
def results(spark, request, tmp_path_factory):
    rows = TABLES[request.param]
    labels = pa.Table.from_pylist(
        [row and row | {"quality": 1, "toxic": 1} for row in rows], LABELS_SCHEMA
    )
    tables = {
        "documents": pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA),
        "labels": labels,
    }
    with running(
        spark, QUERIES, write_tables(tmp_path_factory.mktemp("odd"), tables)
    ) as futures:
        yield futures, [row.get("doc_id") for row in rows]


@pytest.mark.parametrize("query", QUERIES)
def test_returns_one_row_per_document(results, query):
    futures, expected_ids = results
    assert futures[query].result()["doc_id"].to_pylist() == expected_ids

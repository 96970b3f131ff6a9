import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    normalize_rows,
    generate_text,
    create_docs_df,
)
from wherewhen.llm import tokens
from wherewhen.llm.id_ranges import range_partition_by_id
from wherewhen.llm.queries import packed_token_ids
from wherewhen.llm.token_files import (
    TokenFile,
    pack_ids,
    read_manifest,
    read_token_files,
    unpack_ids,
    write_token_files,
)
from wherewhen.llm.tokens import ID_TYPE, Vocabulary, WordEncoder, tokenizer_file

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85    　'.,1aÉΣ漢́\U0001f600",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoder(request):
    return WordEncoder(Path(tokenizer_file(request.param)).read_text("utf-8"), end_id=1)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(tokenizer_file("word_bpe_49k.json"), end_id=1)


def reference_token_ids(tokenizer, texts):
    return [
        [*encoding.ids, 1]
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def encode_to_lists(encoder, texts):
    ids, lengths = encoder.encode(pa.array(texts, pa.string()))
    return [token_ids.tolist() for token_ids in np.split(ids, np.cumsum(lengths))[:-1]]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    assert encoder.may_cut and encode_to_lists(encoder, texts) == reference_token_ids(
        encoder.tokenizer, texts
    )


def test_cache_collisions_do_not_change_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(tokens, "SLOT_BITS", 4)
    small_cache_encoder = WordEncoder(encoder.tokenizer.to_str(), end_id=1)
    for seed in range(6):
        texts = [
            generate_text(seed, 100),
            "a" * 22 + "bc"[seed % 2],
            "a" * 23 + "bc"[seed % 2],
            "a" + "\0" * seed,
        ]
        assert encode_to_lists(small_cache_encoder, texts) == reference_token_ids(
            encoder.tokenizer, texts
        )


def test_falls_back_to_full_text_when_tokenizer_merges_across_words():
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True, use_regex=False
    )
    encoder = WordEncoder(tokenizer.to_str(), end_id=1)
    texts = ["one\ntwo  three", ""]
    assert not encoder.may_cut and encode_to_lists(
        encoder, texts
    ) == reference_token_ids(tokenizer, texts)


@given(
    st.integers(1, 32),
    st.lists(st.integers(0, 2**32 - 1), max_size=40),
    st.integers(0, 40),
)
def test_bit_packing_round_trips_for_any_width_and_offset(bits, values, start):
    ids = np.array(values, np.int64) % (1 << bits)
    packed = pack_ids(ids, bits).tobytes()
    assert len(packed) == -(-bits * len(ids) // 8)
    assert unpack_ids(packed, bits, start, len(ids)).tolist() == ids[start:].tolist()


def test_id_bits_is_minimum_width_for_vocabulary(vocabulary):
    assert (
        vocabulary.id_bits() == 16
        and Vocabulary(vocabulary.path, end_id=65_536).id_bits() == 17
    )


def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, odd_docs, vocabulary, tmp_path
):
    corpus_dir = f"{tmp_path}/with space"
    write_token_files(odd_docs.repartition(5), vocabulary, corpus_dir, block_ids=1_001)
    rows = read_token_files(spark, corpus_dir).orderBy("start").collect()
    expected = reference_token_ids(
        Tokenizer.from_file(vocabulary.path), [row[1] for row in EDGE_CASE_ROWS]
    )
    actual = [(row.doc_id, np.frombuffer(row.ids, ID_TYPE).tolist()) for row in rows]
    assert normalize_rows(actual) == normalize_rows(
        (row[0], ids) for row, ids in zip(EDGE_CASE_ROWS, expected)
    )
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(row[0] for row in EDGE_CASE_ROWS if row[0] is not None),
    ]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]


def test_range_partitioning_splits_skewed_id_across_partitions(spark):
    doc_id_expr = "CASE id % 4 WHEN 0 THEN 77 WHEN 1 THEN hash(id) END AS doc_id"
    docs = spark.range(20_000).selectExpr(doc_id_expr, "string(id) AS text")
    rows = (
        range_partition_by_id(docs)
        .selectExpr("coalesce(doc_id, -1e10)", "xxhash64(text)", "spark_partition_id()")
        .collect()
    )
    assert (
        len(rows) == 20_000
        and rows == sorted(rows)
        and np.bincount([row[2] for row in rows]).max() < 5_000
    )


def test_token_file_supports_random_access(spark, vocabulary, tmp_path):
    wide_vocabulary = Vocabulary(vocabulary.path, end_id=70_000)
    texts = [generate_text(seed, 50) for seed in range(8)]
    write_token_files(
        create_docs_df(spark, enumerate(texts)),
        wide_vocabulary,
        str(tmp_path),
        block_ids=37,
    )
    documents = [
        [*ids[:-1], 70_000]
        for ids in reference_token_ids(Tokenizer.from_file(wide_vocabulary.path), texts)
    ]
    for entry in read_manifest(spark, str(tmp_path)).collect():
        token_file = TokenFile(pa.memory_map(str(tmp_path / entry.file)))
        ids = sum(documents, [])[entry.start : entry.start + entry.tokens]
        assert (
            token_file.bits == 17
            and token_file.document(0).tolist() == documents[entry.first_doc_id]
        )
        assert all(
            token_file.ids(i, min(i + 80, len(ids))).tolist() == ids[i : i + 80]
            for i in range(len(ids) + 1)
        )
        with pytest.raises(IndexError):
            token_file.ids(0, len(ids) + 1)


def test_ignores_partial_files_from_failed_tasks_and_refuses_overwrite(
    spark, vocabulary, tmp_path
):
    docs = create_docs_df(spark, [(1, "one")])
    write_token_files(docs, vocabulary, str(tmp_path))
    (tmp_path / "ids-000000-lost.bin").write_bytes(
        truncated := next(tmp_path.glob("*.bin")).read_bytes()[:-1]
    )
    assert read_token_files(spark, str(tmp_path)).count() == 1
    with pytest.raises(ValueError, match="complete"):
        TokenFile(pa.BufferReader(truncated))
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs, vocabulary, str(tmp_path))


def test_empty_input_writes_empty_corpus(spark, no_docs, vocabulary, tmp_path):
    write_token_files(no_docs, vocabulary, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_sample_documents_round_trip(spark, medium_dir, vocabulary):
    docs = pq.read_table(f"{medium_dir}/documents.parquet").sort_by("doc_id")
    ids = reference_token_ids(
        Tokenizer.from_file(vocabulary.path), docs["text"].to_pylist()
    )
    checksums = [zlib.crc32(np.array(token_ids, "<u4").tobytes()) for token_ids in ids]
    expected = zip(
        docs["doc_id"].to_pylist(),
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        checksums,
    )
    assert sorted(packed_token_ids(spark, medium_dir).collect()) == list(expected)

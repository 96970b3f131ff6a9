import shutil
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparing import assert_same_table, with_simulated_executor_loss
from tests.llm.test_packing import assert_no_gaps
from tests.llm.test_secret_scan import spans_by_plain_patterns
from wherewhen.llm.queries import sequence_vocabulary
from wherewhen.llm.tokens import ID_TYPE
from wherewhen.runtime import pin


def test_each_stage_processes_previous_stage_output(spark, medium_dir, tmp_path):
    chunks = corpus_pipeline.run(spark, medium_dir, str(tmp_path)).collect()
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    non_toxic, deduped, masked, mixed = (df.collect() for df in stage_dfs)

    labels = spark.read.parquet(f"{medium_dir}/labels.parquet").collect()
    retained_ids = {row.doc_id for row in non_toxic}
    assert set(deduped) < set(non_toxic) < set(docs.collect())
    assert (
        np.mean([row.doc_id in retained_ids for row in labels if not row.toxic]) > 0.99
    )
    assert np.mean([row.doc_id in retained_ids for row in labels if row.toxic]) < 0.35
    assert len({row.text for row in deduped}) == len(deduped) > 0.85 * len(non_toxic)

    texts = {row.doc_id: row.text for row in masked}
    assert len(masked) == len(deduped) and not any(
        map(spans_by_plain_patterns, texts.values())
    )
    assert all(
        (texts[row.doc_id] != row.text) == bool(spans_by_plain_patterns(row.text))
        for row in deduped
    )
    assert set(mixed) < set(masked) and 1 < max(Counter(mixed).values()) <= 3

    assert_no_gaps(chunks, 2048)
    assert Counter(row.doc_id for row in chunks if row.piece == 0) == Counter(
        row.doc_id for row in mixed
    )
    token_ids = dict.fromkeys(texts, b"")
    tokenizer = Tokenizer.from_file(sequence_vocabulary().path)
    for doc_id, _, chunk_token_ids in sorted(
        {(row.doc_id, row.piece, row.ids) for row in chunks}
    ):
        token_ids[doc_id] += chunk_token_ids
    assert all(
        tokenizer.decode(np.frombuffer(token_ids[row.doc_id], ID_TYPE)[:-1]) == row.text
        for row in mixed
    )


@pytest.mark.parametrize("fixture", ["odd_docs", "no_docs"])
def test_all_stages_handle_edge_cases_and_empty_input(
    spark, small_dir, request, fixture
):
    dfs = [request.getfixturevalue(fixture)]
    for _, stage in corpus_pipeline.STAGES:
        assert dfs[-1].dtypes == dfs[0].dtypes
        dfs.append(pin(stage(spark, dfs[-1], small_dir)))
    raw, non_toxic, deduped, masked, mixed, chunks = (
        Counter(df.collect()) for df in dfs
    )

    def count_normalized_texts(rows):
        return Counter(
            tuple((row.text or "").encode().split()) for row in rows.elements()
        )

    assert (
        non_toxic == raw
        and deduped <= non_toxic
        and count_normalized_texts(deduped) == Counter(set(count_normalized_texts(raw)))
    )
    assert (
        masked == deduped
        and set(mixed) <= set(masked)
        and max(mixed.values(), default=0) <= 3
    )
    tokenizer = Tokenizer.from_file(sequence_vocabulary().path)
    expected_tokens = Counter()
    packed_tokens = Counter()
    for row, copies in mixed.items():
        expected_tokens[row.doc_id] += copies * (
            len(tokenizer.encode(row.text or "")) + 1
        )
    for chunk in chunks:
        packed_tokens[chunk.doc_id] += chunk.length
    assert packed_tokens == expected_tokens and bool(chunks) == bool(raw)
    assert_no_gaps(list(chunks), 2048)


def test_executor_loss_after_each_checkpoint_does_not_change_output(
    spark, small_dir, monkeypatch
):
    baseline_df = corpus_pipeline.run(spark, small_dir)
    monkeypatch.setattr(
        type(baseline_df),
        "checkpoint",
        with_simulated_executor_loss(spark, type(baseline_df).checkpoint),
    )
    assert_same_table(
        corpus_pipeline.run(spark, small_dir).toArrow(), baseline_df.toArrow()
    )


def test_resume_after_failure_skips_completed_stages(
    spark, small_dir, tmp_path, monkeypatch, capsys
):
    calls, should_succeed = [], False

    def duplicate_rows(spark, docs, data_dir):
        calls.append("doubled")
        return docs.union(docs)

    def failing_stage(spark, docs, data_dir):
        calls.append("fragile")
        return docs.coalesce(1).filter(
            f"assert_true({should_succeed} OR doc_id IS NULL) IS NULL"
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("doubled", duplicate_rows), ("fragile", failing_stage)],
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        corpus_pipeline.run(spark, small_dir, str(tmp_path))
    with pytest.raises(FileExistsError, match="doubled"):
        corpus_pipeline.run(spark, small_dir, str(tmp_path))
    should_succeed, expected_count = (
        True,
        2 * spark.read.parquet(f"{small_dir}/documents.parquet").count(),
    )
    assert (
        corpus_pipeline.run(spark, small_dir, str(tmp_path), resume=True).count()
        == expected_count
    )
    corpus_pipeline.main([small_dir, str(tmp_path), "--resume"])
    assert (
        calls == ["doubled", "fragile", "fragile"]
        and f"fragile: {expected_count} rows" in capsys.readouterr().out
    )


def test_resume_fails_when_input_data_changes(
    spark, small_dir, medium_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("same", lambda spark, docs, data_dir: docs)]
    )
    for name in ("documents.parquet", "labels.parquet"):
        shutil.copyfile(f"{small_dir}/{name}", tmp_path / name)
    corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    shutil.copyfile(f"{medium_dir}/labels.parquet", tmp_path / "labels.parquet")
    with pytest.raises(FileExistsError, match="other data"):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out", resume=True)


def test_resume_fails_on_partial_output_without_modifying_it(
    spark, small_dir, tmp_path
):
    partial_output = tmp_path / "secret_scan" / "_temporary"
    partial_output.mkdir(parents=True)
    with pytest.raises(FileExistsError, match="secret_scan"):
        corpus_pipeline.run(spark, small_dir, str(tmp_path), resume=True)
    assert sorted(tmp_path.rglob("*")) == [partial_output.parent, partial_output]

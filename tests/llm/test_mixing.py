import math
import re
from collections import Counter, defaultdict
from dataclasses import replace
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from tests.comparing import get_executed_plan
from tests.llm.corpus import normalize_rows
from wherewhen import runtime
from wherewhen.llm.mixing import (
    MixtureConfig,
    fixed_weights,
    mix_documents,
    mix_report,
    prose_weight,
)
from wherewhen.llm.queries import MIXTURE, source_mix


def reference_targets(sizes):
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    targets = {}
    while weights:
        scale = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        if not (
            over_limit := [
                name for name in weights if weights[name] * scale > 3 * sizes[name]
            ]
        ):
            break
        for name in over_limit:
            targets[name] = 3 * sizes[name]
            del weights[name]
    return targets | {name: weight * scale for name, weight in weights.items()}


def reference_mix(docs):
    """Yield the expected (doc_id, size, source_size, target, taken) rows by sorting each source in memory."""
    by_source = defaultdict(lambda: defaultdict(list))
    for doc_id, text, source, doc_hash, weight in docs.select(
        "doc_id",
        "text",
        "source",
        F.xxhash64(F.lit(42), "doc_id", "text"),
        prose_weight(),
    ).collect():
        sort_key = -math.log(((doc_hash % 2**64 >> 12) + 0.5) / 2**52) / weight
        by_source[source][sort_key].append(
            (doc_id, len(re.findall(r"[^\x20\x09-\x0D]+", text or "")))
        )
    sizes = {
        name: sum(size for tied_docs in groups.values() for _, size in tied_docs)
        for name, groups in by_source.items()
    }
    for name, target in reference_targets(sizes).items():
        epochs, remaining = divmod(target, sizes[name] or 1)
        for _, tied_docs in sorted(by_source[name].items()):
            group_size = sum(size for _, size in tied_docs)
            copies, remaining = (
                epochs + (remaining > 0 and 2 * remaining >= group_size),
                remaining - group_size,
            )
            yield from (
                (doc_id, size, sizes[name], round(float(target), 6), size * copies)
                for doc_id, size in tied_docs
            )


def collect_rounded_report(report):
    return [(*row[:3], round(row.target, 6), row.taken) for row in report.collect()]


def create_sized_docs(spark, num_rows, source_expr):
    return spark.range(num_rows).selectExpr(
        "id AS doc_id", "'' AS text", f"{source_expr} AS source", "id % 7 + 1 AS words"
    )


def test_edge_case_rows_match_reference_mix(odd_docs):
    report = mix_report(odd_docs, MIXTURE)
    assert normalize_rows(collect_rounded_report(report)) == normalize_rows(
        reference_mix(odd_docs)
    )
    mixed_df = mix_documents(odd_docs, MIXTURE)
    expected = Counter(
        pair
        for row in report.collect()
        for pair in [(row.doc_id, row.source)] * row.copies
    )
    assert (
        mixed_df.columns == odd_docs.columns
        and Counter(mixed_df.select("doc_id", "source").collect()) == expected
    )


def test_redistributes_excess_until_no_source_exceeds_its_limit(spark):
    docs = create_sized_docs(
        spark,
        7_000,
        "CASE WHEN id < 70 THEN 'a' WHEN id < 770 THEN 'b' WHEN id < 6300 THEN 'c' END",
    )
    mixture = MixtureConfig(
        fixed_weights({"a": 10, "b": 1, "c": 1}), size=lambda: F.col("words")
    )
    totals = (
        mix_report(docs, mixture)
        .groupBy("source")
        .agg(F.max("target"), F.sum("taken"), F.max("copies"))
    )
    totals = {name: metrics for name, *metrics in totals.collect()}
    assert (
        totals["a"] == [840, 840, 3]
        and totals["b"] == [8_400, 8_400, 3]
        and totals[None] == [0, 0, 0]
    )
    assert totals["c"] == [18_760, pytest.approx(18_760, abs=3.5), 1]


def test_takes_full_epochs_then_samples_remainder_by_quality(spark):
    quality = F.expr(
        "CASE doc_id % 4 WHEN 0 THEN 9 WHEN 1 THEN 1 WHEN 2 THEN double('nan') END"
    )
    mixture = MixtureConfig(
        fixed_weights({}, 1),
        budget=1.05,
        size=lambda: F.lit(1),
        quality=lambda: quality,
    )
    report = mix_report(create_sized_docs(spark, 40_000, "'hot'"), mixture)
    upsampled = Counter(row.doc_id % 4 for row in report.filter("copies = 2").collect())
    assert (
        report.filter("copies NOT IN (1, 2)").isEmpty()
        and upsampled.total() == 2_000
        and set(upsampled) == {0, 1}
    )
    assert math.log(1 - upsampled[0] / 10_000) / math.log(
        1 - upsampled[1] / 10_000
    ) == pytest.approx(9, rel=0.2)
    assert (
        mix_report(create_sized_docs(spark, 9, "'few'"), replace(mixture, budget=50))
        .filter("copies != 3")
        .isEmpty()
    )


def test_mix_is_independent_of_partitioning_and_broadcast_threshold(spark, monkeypatch):
    docs = create_sized_docs(spark, 9_000, "IF(id < 4000, NULL, id % 500)")
    mixture = replace(MIXTURE, size=lambda: F.col("words"))
    expected = sorted(mix_report(docs, mixture).collect())
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 0)
    assert sorted(mix_report(docs.repartition(7), mixture).collect()) == expected


def test_mix_avoids_shuffles_and_python_udfs_and_handles_empty_input(odd_docs, no_docs):
    assert not re.search(
        r"\bExchange|Python|Arrow", get_executed_plan(mix_documents(odd_docs, MIXTURE))
    )
    assert (
        mix_report(no_docs, MIXTURE).collect()
        == mix_documents(no_docs, MIXTURE).collect()
        == []
    )


def test_sample_documents_match_reference_mix(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    assert sorted(collect_rounded_report(source_mix(spark, medium_dir))) == sorted(
        reference_mix(docs)
    )

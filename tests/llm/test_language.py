import math
import pickle
import re
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import record_fetch_sizes
from tests.llm.corpus import EDGE_CASE_ROWS, SYLLABLES, generate_text, create_docs_df
from wherewhen.llm import language
from wherewhen.llm.language import (
    fit_language_models,
    identify_languages,
    compute_text_costs,
)
from wherewhen.llm.queries import predicted_languages


@pytest.fixture(scope="module")
def training(spark):
    return create_docs_df(
        spark,
        [
            (seed, generate_text(seed, 60, lang), lang)
            for lang in SYLLABLES
            for seed in range(600)
        ],
    )


@pytest.fixture(scope="module")
def models(training):
    return fit_language_models(training, order=3, reject_rate=0.05)


def trigrams(text):
    padded = "  " + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [padded[i : i + 3] for i in range(len(padded) - 2)]


def reference_kneser_ney_bits(train_texts, text):
    counts = {
        3: Counter(
            ngram for train_text in train_texts for ngram in trigrams(train_text)
        )
    }
    for order in (2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def probability(ngram):
        if not ngram:
            return 1 / 0x110000
        ngram_counts = counts[len(ngram)]
        n1, n2 = (
            1 + sum(count == frequency for count in ngram_counts.values())
            for frequency in (1, 2)
        )
        discount = n1 / (n1 + 2 * n2)
        context_counts = [
            count for other, count in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return probability(ngram[1:])
        return (
            max(ngram_counts[ngram] - discount, 0)
            + discount * len(context_counts) * probability(ngram[1:])
        ) / sum(context_counts)

    return -sum(math.log2(probability(ngram)) for ngram in trigrams(text))


def test_costs_match_reference_kneser_ney_model(training, models):
    train_texts = [
        row.text
        for row in training.filter(
            "lang = 'bb' AND pmod(xxhash64(text), 10) != 0"
        ).collect()
    ]
    texts = [
        generate_text("new", 20, "bb"),
        "Schöber, 12 UNGE!",
        generate_text("other", 5, "cc"),
        "q",
        "42",
    ]
    bits, lengths = compute_text_costs(pa.array(texts), models.tables, models.order)
    assert lengths.tolist() == [len(trigrams(text)) for text in texts]
    assert bits[:, 1] == pytest.approx(
        [reference_kneser_ney_bits(train_texts, text) for text in texts], abs=1e-3
    )


def test_costs_are_independent_of_chunking_and_batching(models, monkeypatch):
    texts = [
        generate_text(1, 300),
        "",
        generate_text(2, 7, "bb"),
        "!",
        generate_text(3, 90, "cc"),
    ]
    unbatched_costs = np.vstack(
        [
            compute_text_costs(pa.array([text]), models.tables, models.order)[0]
            for text in texts
        ]
    )
    monkeypatch.setattr(language, "CHUNK_CHARACTERS", 53)
    assert (
        compute_text_costs(pa.array(texts), models.tables, models.order)[0]
        == unbatched_costs
    ).all()


def test_identifies_unseen_texts_with_low_rejection_rate(spark, models):
    docs = create_docs_df(
        spark,
        [
            (0, generate_text(-seed - 0.5, 60, lang), lang)
            for lang in SYLLABLES
            for seed in range(200)
        ],
    )
    rows = identify_languages(docs, models).collect()
    assert all(row.lang_pred == row.lang and row.score > 0.99 for row in rows)
    assert sum(row.rejected for row in rows) < 0.08 * len(rows)


def test_rejects_unknown_language_and_scores_full_text(spark, models):
    texts = [
        "Quick zephyrs blow, vexing daft Jim",
        generate_text(1, 3_000, "aa") + generate_text(2, 30_000, "bb"),
    ]
    unknown, mixed = sorted(
        identify_languages(create_docs_df(spark, enumerate(texts)), models).collect()
    )
    assert (
        unknown.rejected and unknown.lang_pred in SYLLABLES and mixed.lang_pred == "bb"
    )


def test_ties_resolve_to_first_language(spark, models):
    identical_models = replace(models, tables=[models.tables[1]] * 3)
    (row,) = identify_languages(
        create_docs_df(spark, [(1, generate_text(1, 30, "bb"))]), identical_models
    ).collect()
    assert row.lang_pred == "aa" and row.score == pytest.approx(1 / 3)


def test_pruned_models_still_identify_languages(spark, training):
    pruned_models = fit_language_models(training, order=4, max_grams=360)
    assert sum(len(tables[0]) for tables in pruned_models.tables) <= 360
    docs = create_docs_df(
        spark, [(0, generate_text("new", 60, lang), lang) for lang in SYLLABLES]
    )
    assert all(
        row.lang_pred == row.lang
        for row in identify_languages(docs, pruned_models).collect()
    )


def test_large_alphabet_retains_over_a_million_ngrams(spark, monkeypatch):
    fetch_sizes = record_fetch_sizes(spark, monkeypatch)
    monkeypatch.delattr(type(spark.sparkContext), "broadcast")
    code_points = np.random.default_rng(1).integers(0x4E00, 0x9F00, (100, 4_500))
    docs = create_docs_df(
        spark,
        [
            (doc_id, "".join(map(chr, row)), "zz")
            for doc_id, row in enumerate(code_points)
        ],
    )
    train_texts = [
        f"   {row.text} "
        for row in docs.filter("pmod(xxhash64(text), 10) != 0").collect()
    ]
    ngrams = {
        text[end - order : end]
        for text in train_texts
        for end in range(4, len(text) + 1)
        for order in (1, 2, 3, 4)
    }
    models = fit_language_models(docs)
    assert len(models.tables[0][0]) == len(ngrams) > 1_000_000
    assert sum(fetch_sizes) < 100 and len(pickle.dumps(models)) < 2_000


def test_costs_are_unchanged_with_many_shards_and_small_cache(
    training, models, monkeypatch, tmp_path
):
    monkeypatch.setattr("wherewhen.llm.hash_tables.SHARD_ENTRIES", 10)
    monkeypatch.setattr("wherewhen.llm.hash_tables.OPEN_BYTES", 500)
    sharded = fit_language_models(
        training, order=3, reject_rate=0.05, folder=str(tmp_path)
    )
    texts = pa.array([generate_text("new", 50, lang) for lang in SYLLABLES])
    assert (
        len(list(tmp_path.iterdir())) > 30
        and (sharded.last_bins == models.last_bins).all()
    )
    assert compute_text_costs(texts, sharded.tables, 3)[0] == pytest.approx(
        compute_text_costs(texts, models.tables, 3)[0]
    )


def test_fit_and_identify_handle_edge_case_rows(odd_docs):
    models = fit_language_models(odd_docs)
    rows = identify_languages(odd_docs, models).collect()
    assert models.languages == list(SYLLABLES) and len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        assert (
            (row.lang_pred == "und")
            == (not any(map(str.isalpha, row.text or "")))
            == (row.score == 0)
        )
        assert 0 <= row.score <= 1 and row.verdict == "verdict"


def test_empty_training_set_predicts_undetermined_language(spark, no_docs):
    models = fit_language_models(no_docs)
    assert identify_languages(no_docs, models).collect() == []
    assert identify_languages(create_docs_df(spark, [(1, "text")]), models).first()[
        -4:
    ] == ("und", 0, None, True)


def test_identifies_held_out_sample_documents(spark, medium_dir):
    ground_truth_df = spark.read.parquet(f"{medium_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    rows = (
        predicted_languages(spark, medium_dir).join(ground_truth_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.99


def test_prunes_and_logs_only_when_ngram_limit_is_exceeded(spark, caplog):
    def count_stored_ngrams(limit):
        return sum(
            len(hashes)
            for hashes, *_ in fit_language_models(docs, max_grams=limit).tables
        )

    docs = create_docs_df(
        spark,
        [
            (seed, generate_text(seed, 60, lang), lang)
            for lang in ("aa", "bb")
            for seed in range(20)
        ],
    )
    total_ngrams = count_stored_ngrams(1_000_000)
    assert count_stored_ngrams(total_ngrams) == total_ngrams and not caplog.records
    assert 0.8 * total_ngrams < count_stored_ngrams(total_ngrams - 1) < total_ngrams
    assert f"of {total_ngrams:,} n-grams" in caplog.text

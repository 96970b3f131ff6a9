"""Tests for toxicity scoring. The insults are synthetic nonsense words."""

import math
import re
from collections import Counter
from pathlib import Path
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    normalize_rows,
    generate_text,
    create_docs_df,
)
from wherewhen.llm import ordinal
from wherewhen.llm.ordinal import (
    SparseRows,
    exceedance_probabilities,
    fit_cumulative_link,
)
from wherewhen.llm.queries import severity_model, toxicity_grades
from wherewhen.llm.toxicity import (
    SeverityModel,
    Training,
    drop_toxic,
    fit_severity,
    score_toxicity,
)
from wherewhen.operators.blocks import summed
from wherewhen.runtime import create_local_dataframe

INSULTS = [
    [],
    ["blarg", "Snorf!"],
    ["grizzlewump", "«fnordle»"],
    ["VEXQUAT", "zzyzwick"],
]


def create_labelled_corpus(spark, seeds):
    def make_text(seed):
        words = generate_text(seed, 80).split() + Random(seed).choices(
            INSULTS[grades[seed]] or [""], k=3
        )
        return " ".join(Random(seed).sample(words, len(words)))

    grades = {seed: max(0, seed % 8 - 4) for seed in seeds}
    return create_docs_df(
        spark, [(seed, make_text(seed)) for seed in seeds]
    ), create_labels_df(spark, grades.items())


def create_labels_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id bigint, level int")


def generate_unspaced_text(seed, first_letter, insults):
    """Generate synthetic words joined without spaces, with `insults` insults inserted in the second half."""
    rng = Random(seed)
    letters = [chr(ord(first_letter) + offset) for offset in range(26)]
    words = [
        "".join(Random(rng.randrange(300)).choices(letters, k=3)) for _ in range(80)
    ]
    for _ in range(insults):
        words.insert(
            rng.randrange(40, 80),
            "".join(Random(-1000 - rng.randrange(6)).choices(letters, k=3)),
        )
    return "".join(words)


def reference_terms(text):
    """Yield the terms of each token: prefixes for a word, or n-grams for each character of unspaced text."""
    for word in re.findall(r"[^\W_]+", text.lower()):
        if len(word) > 40 or re.search("[ก-๛一-鿿]", word):
            yield from (
                [word[i:end] for end in range(i + 1, min(i + 5, len(word)) + 1)]
                for i in range(len(word))
            )
        else:
            yield [f"{word}."[:length] for length in (None, 4, 5, 6, 7)]


def reference_probabilities(text, model):
    """Return the probability of exceeding each threshold, by brute force over all sliding windows."""
    tokens = list(reference_terms(text))
    weights = dict(zip(model.terms, model.weights))
    window_scores = []
    for start in range(-150, len(tokens), 150):
        counts = Counter(
            term for terms in tokens[max(0, start) : start + 300] for term in terms
        )
        total = sum(
            weights.get(term, 0) * (1 + math.log(count))
            for term, count in counts.items()
        )
        window_scores.append(total * 200 / (100 + np.clip(len(tokens), 100, 300)))
    return [
        1 / (1 + math.exp(threshold - max(window_scores)))
        for threshold in model.thresholds
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_severity(
        *create_labelled_corpus(spark, range(800)),
        "level",
        Training(sample_per_grade=150),
    )


def test_fit_recovers_known_proportional_odds_model():
    rng = np.random.default_rng(1)
    weights = np.array([2.0, 0.7, 0.0])
    thresholds = np.array([0.5, 1.5, 3.5])
    dense = rng.random((20_000, 3)) * 2 * (rng.random((20_000, 3)) < 0.6)
    ranks = np.searchsorted(thresholds, dense @ weights + rng.logistic(size=len(dense)))
    features = SparseRows(*np.nonzero(dense), dense[dense > 0])
    fitted = fit_cumulative_link(features, 3, ranks, np.ones(len(dense)), penalty=0.05)
    assert np.concatenate(fitted) == pytest.approx(
        np.concatenate([weights, thresholds]), abs=0.08
    )
    assert (np.diff(exceedance_probabilities(dense @ fitted[0], fitted[1])) <= 0).all()


def test_scores_match_sliding_window_reference(spark):
    texts = [
        "",
        "Ta-KO, mi!",
        "漢",
        "x" * 40,
        "y" * 41,
        *(generate_text(size, size) for size in (149, 150, 300, 301, 1_777)),
    ]
    texts += [
        f"{generate_text(1, 200)} {generate_unspaced_text(1, letter, 0) * 3}. {generate_text(2, 99, 'cc')}"
        for letter in "aก一"
    ]
    terms = sorted(
        {
            term
            for text in texts
            for token_terms in reference_terms(text)
            for term in token_terms
        }
    )[::2]
    weights = np.random.default_rng(1).random(len(terms)) / 40
    model = SeverityModel(
        terms, weights, grades=np.array([0, 1, 5]), thresholds=np.array([1.0, 4.0])
    )
    for row in score_toxicity(create_docs_df(spark, enumerate(texts)), model).collect():
        p_toxic, p_severe = reference_probabilities(row.text, model)
        assert (row.p_toxic, row.severity) == pytest.approx(
            (p_toxic, p_toxic + 4 * p_severe)
        )
        assert (row.grade, row.toxic) == (
            (p_toxic > 0.5) + 4 * (p_severe > 0.5),
            p_toxic > 0.5,
        )


def test_drop_toxic_keeps_documents_exactly_at_cutoff(spark):
    neutral_model = SeverityModel([], np.empty(0), np.array([0, 1]), np.zeros(1))
    docs = create_docs_df(spark, [(1, "any")] * 2)
    assert [
        drop_toxic(docs, neutral_model, cutoff).count() for cutoff in (0.5, 0.499)
    ] == [2, 0]


def test_detects_insults_in_unspaced_text(spark):
    rows = [
        (
            seed,
            generate_unspaced_text(seed, "aก一"[seed % 3], insults=8 * (seed % 4 == 0)),
        )
        for seed in range(1_200)
    ]
    labels = create_labels_df(
        spark, [(seed, int(seed % 4 == 0)) for seed in range(900)]
    )
    scored = score_toxicity(
        create_docs_df(spark, rows[900:]),
        fit_severity(create_docs_df(spark, rows), labels, "level"),
    ).toPandas()
    toxic_rates = scored.groupby(
        [scored.doc_id % 4 == 0, scored.doc_id % 3]
    ).toxic.mean()
    assert toxic_rates[True].min() >= 0.9 and toxic_rates[False].max() < 0.02


def test_predicts_ordinal_grades_for_unseen_documents(spark, model):
    docs, labels = create_labelled_corpus(spark, range(1_000, 1_400))
    scored = score_toxicity(docs, model).join(labels, "doc_id").toPandas()
    assert (np.diff(model.thresholds) > 0).all() and len(model.thresholds) == 3
    assert (scored.toxic == (scored.level > 0)).all() and (
        scored.grade == scored.level
    ).mean() > 0.95
    assert scored.groupby("level").severity.mean().tolist() == pytest.approx(
        [0, 1, 2, 3], abs=0.2
    )


def test_detects_insults_at_end_of_long_text(spark, model):
    long_text = generate_text("long", 4_000)
    docs = create_docs_df(
        spark, [(1, long_text), (2, long_text + " vexquat zzyzwick" * 40)]
    )
    assert [row.doc_id for row in drop_toxic(docs, model).collect()] == [1]


def test_detects_short_toxic_passage_anywhere_in_long_text(spark, model):
    words = generate_text("long", 20_000).split()
    passage = "vexquat zzyzwick vexquat"
    rows = [
        (offset, " ".join([*words[:offset], passage, *words[offset:]]))
        for offset in (0, 299, 449, 10_000, 20_000)
    ]
    assert [
        row.doc_id
        for row in drop_toxic(
            create_docs_df(spark, [*rows, (-1, " ".join(words))]), model
        ).collect()
    ] == [-1]


def test_binary_labels_are_graded_by_toxic_term_density_regardless_of_length(spark):
    def make_text(seed):
        insults_per_chunk = (0, 0, 2, 12)[seed % 4]
        num_chunks = (1, 3, 8, 20, 50)[seed % 5]
        return " ".join(
            generate_text(f"{seed} {chunk}", 100) + " blarg" * insults_per_chunk
            for chunk in range(num_chunks)
        )

    docs = create_docs_df(spark, [(seed, make_text(seed)) for seed in range(240)])
    labels = create_labels_df(spark, [(seed, int(seed % 4 > 1)) for seed in range(200)])
    model = fit_severity(docs, labels, "level", Training(flag_levels=2))
    assert [row.grade for row in sorted(score_toxicity(docs, model).collect())] == [
        0,
        0,
        1,
        2,
    ] * 60


def test_distributed_fit_converges_to_driver_fit_in_few_passes(spark, monkeypatch):
    corpus = create_labelled_corpus(spark, range(160))
    passes = []
    driver_model = fit_severity(*corpus, "level")
    monkeypatch.setattr("wherewhen.llm.toxicity.MOST_ENTRIES", 50)
    monkeypatch.setattr(
        ordinal, "summed", lambda *args: passes.append(args) or summed(*args)
    )
    distributed_model = fit_severity(*corpus, "level")
    assert (
        distributed_model.terms == driver_model.terms
        and {"blarg.", "vexquat."} <= set(distributed_model.terms)
        and 0 < len(passes) < 100
    )
    assert distributed_model.weights == pytest.approx(driver_model.weights, abs=1e-4)
    assert distributed_model.thresholds == pytest.approx(
        driver_model.thresholds, abs=1e-4
    )


def test_fit_raises_when_max_grades_or_max_terms_is_exceeded(spark):
    for config, expected_message in [
        (Training(max_grades=3), "3 grades"),
        (Training(max_terms=2), "2 terms"),
    ]:
        with pytest.raises(ValueError, match=expected_message):
            fit_severity(*create_labelled_corpus(spark, range(160)), "level", config)


def test_edge_case_rows_are_non_toxic_and_pass_through_unchanged(
    odd_docs, no_docs, model
):
    rows = score_toxicity(odd_docs, model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        row.severity < 0.05 and row.verdict == "verdict" for row in rows
    )
    assert normalize_rows(drop_toxic(odd_docs, model).collect()) == normalize_rows(
        odd_docs.collect()
    )
    assert drop_toxic(no_docs, model).collect() == []


@pytest.mark.parametrize(
    ("labels", "severity"),
    [
        ([], 0),
        ([(100, 2), (None, 0), (1, None)], 2),
        ([(-20, 0), (1, 0), (8, 0), (15, 0), (15, 1)], 0.25),
    ],
    ids=["none", "one grade", "no markers"],
)
def test_uninformative_labels_predict_mean_severity(spark, odd_docs, labels, severity):
    model = fit_severity(odd_docs, create_labels_df(spark, labels), "level")
    assert score_toxicity(odd_docs, model).first().severity == pytest.approx(
        severity, abs=0.01
    )


def test_recall_and_false_positive_rate_on_held_out_documents(spark, large_dir):
    docs, labels = (
        spark.read.parquet(f"{large_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    model = fit_severity(
        docs, labels.where("doc_id % 3 > 0"), "toxic", Training(flag_levels=2)
    )
    held_out = labels.where("doc_id % 3 = 0").selectExpr("doc_id", "toxic = 1 AS truth")
    scored = (
        score_toxicity(docs, model)
        .join(held_out, "doc_id")
        .select("toxic", "truth")
        .toPandas()
    )
    assert (
        scored.toxic[scored.truth].mean() > 0.88
        and scored.toxic[~scored.truth].mean() < 0.005
    )


@pytest.mark.parametrize("dropped", [[], ["lang"]], ids=["with languages", "without"])
def test_learns_insults_of_low_resource_language(spark, dropped):
    rows = [
        (seed, generate_text(seed, 80) + " blarg" * 3 * (seed < 60))
        for seed in range(300)
    ]
    rows += [
        (seed, generate_text(seed, 80, "bb") + " snorf" * 3 * (seed < 303), "bb")
        for seed in range(300, 320)
    ]
    labels = create_labels_df(
        spark, [(seed, int(seed < 60 or 300 <= seed < 303)) for seed in range(320)]
    )
    model = fit_severity(create_docs_df(spark, rows).drop(*dropped), labels, "level")
    unseen_docs = create_docs_df(
        spark,
        [
            (seed, generate_text(seed, 80, "bb") + " snorf" * 3 * (seed % 2))
            for seed in range(400, 420)
        ],
    )
    assert sorted(row.doc_id for row in drop_toxic(unseen_docs, model).collect()) == [
        *range(400, 420, 2)
    ]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_small_training_set_generalizes_in_every_language(spark, large_dir, folder):
    train_dir = str(Path(large_dir).with_name(folder))
    docs, labels = (
        spark.read.parquet(f"{large_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    unseen_docs = docs.join(
        spark.read.parquet(f"{train_dir}/documents.parquet"), "text", "left_anti"
    )
    unseen_docs = unseen_docs.join(
        labels.selectExpr("doc_id", "toxic = 1 AS truth"), "doc_id"
    )
    scored = (
        score_toxicity(unseen_docs, severity_model(spark, train_dir))
        .select("lang", "toxic", "truth")
        .toPandas()
    )
    recall = scored[scored.truth].groupby("lang").toxic.mean()
    assert (
        len(recall) == 4
        and recall.min() > 0.6
        and scored.toxic[~scored.truth].mean() < 0.005
    )


def test_every_sample_document_is_graded(spark, small_dir):
    rows = toxicity_grades(spark, small_dir).collect()
    assert len(rows) == spark.read.parquet(f"{small_dir}/documents.parquet").count()
    assert all(
        0 <= row.p_toxic <= row.severity + 1e-12 <= 2.001
        and row.toxic == (row.grade > 0)
        for row in rows
    )

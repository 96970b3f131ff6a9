import math
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, normalize_rows
from wherewhen.llm.quality import (
    POOLED_STRATUM,
    RiskControl,
    apply_thresholds,
    binomial_tail,
    calibrate_thresholds,
    evaluate_quality,
    rate_upper_bound,
)
from wherewhen.llm.queries import quality_verdicts
from wherewhen.runtime import create_local_dataframe

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
SINGLE_RULE_CONTROL = RiskControl(rules={"noise": "noise"})


def reference_counts(text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = list(filter(word_pattern.search, (text or "").split("\n")))
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    counts = (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        n_repeat_words,
        len(words) < 10 or 100 * n_repeat_words > 20 * len(words),
    )


def create_overlapping_docs(spark, stratum_sizes, seed):
    """Create labelled document metrics whose `noise` distributions overlap.

    `noise` is only moderately higher for bad documents, and is shifted up for the whole `loud` stratum.
    """
    rng = np.random.default_rng(seed)
    strata = np.repeat(list(stratum_sizes), list(stratum_sizes.values()))
    quality = (rng.random(len(strata)) < 0.5).astype(int)
    noise = rng.normal(1 - quality + (strata == "loud"))
    columns = {
        "doc_id": np.arange(len(strata)),
        "stratum": strata,
        "noise": noise,
        "quality": quality,
    }
    return spark.createDataFrame(pa.table(columns)).withColumn(
        "base_failed", F.lit(False)
    )


@pytest.mark.parametrize(
    ("events", "trials", "rate"),
    [(0, 59, 0.05), (3, 200, 0.05), (40, 40, 0.9), (11, 900, 0.01)],
)
def test_binomial_tail_matches_exact_sum(events, trials, rate):
    expected = sum(
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(events + 1)
    )
    assert binomial_tail(events, trials, rate) == pytest.approx(expected)


def test_known_clopper_pearson_bounds():
    assert rate_upper_bound(0, 100, 0.05) == pytest.approx(1 - 0.05 ** (1 / 100))
    assert rate_upper_bound(5, 20, 0.025) == pytest.approx(0.491, abs=1e-3)


def test_risk_limit_holds_per_stratum_even_if_stricter_cutoff_has_fewer_errors(spark):
    labelled_df, test_df = (
        create_overlapping_docs(spark, {"calm": 9_000, "loud": 3_000}, seed)
        for seed in (1, 2)
    )
    thresholds = calibrate_thresholds(
        labelled_df.drop("quality"), labelled_df, SINGLE_RULE_CONTROL
    )
    keep_rates = (
        apply_thresholds(test_df, thresholds)
        .groupBy("stratum", "quality")
        .agg(F.avg(F.col("kept").cast("int")))
    )
    keep_rates = {
        (stratum, quality): rate for stratum, quality, rate in keep_rates.collect()
    }
    assert all(
        0.95 <= keep_rates[name, 1] < 0.995 and keep_rates[name, 0] < 0.93
        for name in ("calm", "loud")
    )
    calm_cert, loud_cert = (thresholds.certificates[name] for name in ("calm", "loud"))
    assert loud_cert.cutoffs["noise"] > calm_cert.cutoffs["noise"]
    assert (
        0.05
        > loud_cert.risk_bound
        == pytest.approx(rate_upper_bound(loud_cert.rejected, loud_cert.good, 0.05 / 2))
    )


def test_cutoffs_match_reference_grid_search(spark):
    labelled_df = create_overlapping_docs(spark, {"calm": 3_000, "loud": 1_500}, seed=4)
    certificates = calibrate_thresholds(
        labelled_df.drop("quality"), labelled_df, SINGLE_RULE_CONTROL
    ).certificates
    pdf = labelled_df.selectExpr(
        "*", "pmod(xxhash64(doc_id), 4) = 0 AS proposes"
    ).toPandas()
    baseline_noise = pdf.noise[pdf.proposes & (pdf.quality == 1)]
    for name, holdout in pdf[~pdf.proposes].groupby("stratum"):
        good, bad, errors_by_cutoff = (
            holdout.noise[holdout.quality == 1],
            holdout.noise[holdout.quality == 0],
            {},
        )
        for cutoff in baseline_noise.mean() + baseline_noise.std(
            ddof=0
        ) * 2 ** np.arange(6, -0.1, -0.25):
            false_rejects = int((good > cutoff).sum())
            if (
                sum(
                    math.comb(len(good), k) * 19 ** (len(good) - k)
                    for k in range(false_rejects + 1)
                )
                / 20 ** len(good)
                > 0.025
            ):
                break
            errors_by_cutoff[cutoff] = false_rejects + (bad <= cutoff).sum()
        assert certificates[name].cutoffs["noise"] == pytest.approx(
            min(errors_by_cutoff, key=errors_by_cutoff.get), abs=1e-4
        )
        assert certificates[name].good == len(good)


def test_stratum_with_enough_labels_is_never_pooled(spark):
    labelled_df = create_overlapping_docs(
        spark, dict.fromkeys(["a", "b", "c"], 600) | {"rare": 40}, seed=5
    )
    assert (
        len(
            calibrate_thresholds(
                labelled_df.drop("quality"),
                labelled_df,
                replace(SINGLE_RULE_CONTROL, max_strata=3),
            ).strata
        )
        == 3
    )
    with pytest.raises(ValueError, match="max_strata"):
        calibrate_thresholds(
            labelled_df.drop("quality"),
            labelled_df,
            replace(SINGLE_RULE_CONTROL, max_strata=2),
        )


def test_pools_small_strata_and_skips_certification_with_too_few_labels(spark):
    labelled_df = create_overlapping_docs(
        spark,
        {"calm": 2_000, None: 300, **{f"rare {n}": 60 for n in range(20)}},
        seed=3,
    )
    thresholds = calibrate_thresholds(
        labelled_df.drop("quality"), labelled_df, SINGLE_RULE_CONTROL
    )
    assert thresholds.strata == ["calm"] and set(thresholds.certificates) == {
        "calm",
        POOLED_STRATUM,
    }
    uncertified_thresholds = calibrate_thresholds(
        labelled_df.drop("quality"),
        labelled_df.where("doc_id < 80"),
        SINGLE_RULE_CONTROL,
    )
    assert (
        apply_thresholds(labelled_df, uncertified_thresholds)
        .where("NOT kept OR risk_bound IS NOT NULL")
        .isEmpty()
    )


def test_edge_case_rows_and_labels_fall_back_to_base_rules(spark, odd_docs, no_docs):
    labels = create_local_dataframe(
        spark,
        [(100, 1), (100, 0), (101, None), (None, 1), (5, 0)],
        "doc_id bigint, quality int",
    )
    rows = (
        evaluate_quality(odd_docs, labels)
        .select("doc_id", *BASE_COLUMNS, F.expr("NOT kept"))
        .collect()
    )
    expected = [
        (row[0], *(counts := reference_counts(row[1])), counts[-1])
        for row in EDGE_CASE_ROWS
    ]
    assert normalize_rows(rows) == normalize_rows(expected)
    assert evaluate_quality(no_docs, labels.limit(0)).collect() == []


def test_sample_documents_match_reference_counts_and_low_quality_is_rejected(
    spark, medium_dir
):
    docs, labels = (
        spark.read.parquet(f"{medium_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    rows = (
        quality_verdicts(spark, medium_dir)
        .join(docs, "doc_id")
        .join(labels, "doc_id", "left")
        .collect()
    )
    assert len(rows) == docs.count()
    assert all(
        tuple(row[name] for name in BASE_COLUMNS) == reference_counts(row.text)
        for row in rows
    )
    assert not any(row.kept for row in rows if row.base_failed)
    assert (
        np.mean([row.kept for row in rows if row.quality == 1 and not row.base_failed])
        > 0.98
    )
    assert (
        np.mean([row.kept for row in rows if row.quality == 0 and not row.base_failed])
        < 0.1
    )

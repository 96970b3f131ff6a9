"""Quality filters with a guaranteed bound on false rejections (Angelopoulos et al., "Learn then Test", 2021).

A quarter of the labelled documents is used to build candidate cutoffs: each rule's mean over good documents
plus a decreasing number of standard deviations. The remaining labelled documents form the holdout. In each
stratum, candidates are tested from lenient to strict with an exact binomial test until one fails. Fixed-sequence
testing needs no multiple-testing correction, and a Bonferroni correction is applied across strata. The guarantee
then holds for all certified candidates simultaneously, so the one with the fewest holdout errors is selected.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from itertools import takewhile
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wherewhen.functions.basics import lookup_value
from wherewhen.llm.quality_signals import text_counts
from wherewhen.runtime import pin

# Fixed rules that apply before any cutoff and are not covered by the guarantee.
BASE_FAILURE_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

# Each rule is a SQL expression over a text's counts; higher values indicate lower quality.
RULES = {
    "symbols": "n_symbols / greatest(n_words, 1)",
    "letterless_words": "n_letterless / greatest(n_words, 1)",
    "shouted_words": "n_shouted / greatest(n_words, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "long_words": "word_chars / greatest(n_words, 1)",
    "short_words": "n_words / greatest(word_chars, 1)",
}

# Candidates range from 64 standard deviations down to 1. Each rule's deviation is floored at `MIN_DEVIATION`.
CUTOFF_MULTIPLIERS = tuple(2 ** (step / 4) for step in range(24, -1, -1))
MIN_DEVIATION = 0.01

# Shared by null strata and by strata with too few good holdout documents for their own guarantee.
POOLED_STRATUM = "(pooled)"


@dataclass(frozen=True)
class RiskControl:
    """Settings for the false rejection guarantee.

    With probability `confidence`, the cutoffs reject at most `max_false_rejection` of the good documents in
    every stratum, provided the labelled documents are a random sample. If more than `max_strata` strata have
    enough labels for their own guarantee, calibration raises an error rather than pooling them.
    """

    stratum: str = "lang"
    max_false_rejection: float = 0.05
    confidence: float = 0.95
    max_strata: int = 1000
    rules: Mapping[str, str] = field(default_factory=RULES.copy)


class Certificate(NamedTuple):
    """A stratum's cutoffs, its `good` holdout count, how many of those are `rejected`, and that rate's upper bound."""

    cutoffs: dict[str, float]
    good: int
    rejected: int
    risk_bound: float


class Thresholds(NamedTuple):
    """The unpooled strata, and a certificate for each stratum (including `POOLED_STRATUM`) where a candidate passed."""

    control: RiskControl
    strata: list[str]
    certificates: dict[str, Certificate]


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, control: RiskControl = RiskControl()
) -> DataFrame:
    """Compute quality signals once, calibrate cutoffs on the labelled documents, and apply them to all documents.

    Every row is evaluated on its full text, even if its id is null or duplicated; duplicate rows count once
    during calibration. A null or empty text fails the base rules, and a null stratum is pooled. Without enough
    labels, only the base rules apply. Other columns are not read. Empty input gives empty output.
    """
    signals_df = pin(compute_quality_signals(docs, control.stratum))
    return apply_thresholds(
        signals_df, calibrate_thresholds(signals_df, labels, control)
    )


def compute_quality_signals(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return `doc_id`, `stratum`, the `text_counts` fields and `base_failed` per row. Null or empty texts fail."""
    counts = text_counts(F.col("text")).alias("n")
    counts_df = docs.select(
        "doc_id", F.col(stratum).cast("string").alias("stratum"), counts
    )
    return counts_df.select("doc_id", "stratum", "n.*").withColumn(
        "base_failed", F.expr(BASE_FAILURE_CONDITION)
    )


def calibrate_thresholds(
    signals_df: DataFrame, labels: DataFrame, control: RiskControl = RiskControl()
) -> Thresholds:
    """Certify cutoffs from `labels`, where `quality` is 1 for a good `doc_id` and 0 for a bad one.

    Null labels and ids are ignored. A document with multiple labels is good if any of them is positive.
    """
    doc_labels_df = (
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("max(int(quality)) > 0 AS good"))
    )
    labelled_df = pin(
        signals_df.filter("NOT base_failed").join(doc_labels_df, "doc_id").distinct()
    )
    is_train = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    candidates = _build_candidate_cutoffs(
        labelled_df.filter(is_train & F.col("good")), control.rules
    )
    holdout_df = labelled_df.filter(~is_train)
    strata = _select_unpooled_strata(holdout_df.filter("good"), control)

    num_passed_sql = " + ".join(
        f"int({_build_pass_condition(cutoffs, control.rules)})"
        for cutoffs in candidates
    )
    histograms = {
        name: np.zeros((2, len(candidates) + 1), np.int64)
        for name in (*strata, POOLED_STRATUM)
    }
    for name, is_good, num_passed, count in (
        holdout_df.groupBy(_pooled_stratum(strata), "good", F.expr(num_passed_sql))
        .count()
        .collect()
    ):
        histograms[name][int(is_good), num_passed] = count
    testable = [
        (name, histogram)
        for name, histogram in histograms.items()
        if histogram[1].any()
    ]
    alpha = (1 - control.confidence) / max(1, len(testable))
    certificates = {
        name: _certify_cutoffs(
            bad, good, candidates, control.max_false_rejection, alpha
        )
        for name, (bad, good) in testable
    }
    return Thresholds(
        control,
        strata,
        {
            name: certificate
            for name, certificate in certificates.items()
            if certificate
        },
    )


def apply_thresholds(signals_df: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Add `failed_rules`, the stratum's `risk_bound`, and `kept` (no base failure and no rule above its cutoff).

    A value equal to its cutoff passes. A stratum without a certificate has no cutoffs and a null bound.
    """
    stratum = _pooled_stratum(thresholds.strata)

    def lookup_by_stratum(getter: Callable[[Certificate], float]) -> Column:
        return lookup_value(
            stratum,
            {name: getter(cert) for name, cert in thresholds.certificates.items()},
            "double",
        )

    failures = [
        F.when(
            F.expr(signal) > lookup_by_stratum(lambda cert: cert.cutoffs[rule]), rule
        )
        for rule, signal in thresholds.control.rules.items()
    ]
    risk_bound = lookup_by_stratum(lambda cert: cert.risk_bound)
    evaluated_df = signals_df.withColumns(
        {"failed_rules": F.array_compact(F.array(*failures)), "risk_bound": risk_bound}
    )
    return evaluated_df.withColumns(
        {
            "stratum": stratum,
            "kept": F.expr("NOT base_failed AND size(failed_rules) = 0"),
        }
    )


def binomial_tail(events: int, trials: int, rate: float) -> float:
    """Return the exact binomial probability of at most `events` in `trials`. Requires 0 < `rate` < 1."""
    log_ratios = np.log(
        (trials - np.arange(events)) / np.arange(1, events + 1) * rate / (1 - rate)
    )
    return min(
        1.0,
        math.exp(
            trials * math.log1p(-rate)
            + np.logaddexp.reduce(np.append(0.0, np.cumsum(log_ratios)))
        ),
    )


def rate_upper_bound(events: int, trials: int, alpha: float) -> float:
    """Return the Clopper-Pearson upper bound: the rate at which the probability of at most `events` is `alpha`."""
    low, high = 0.0, 1.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if binomial_tail(events, trials, middle) > alpha
            else (low, middle)
        )
    return high


def _build_candidate_cutoffs(
    good_df: DataFrame, rules: Mapping[str, str]
) -> list[dict[str, float]]:
    """Return the cutoffs for each multiplier. Moments are rounded because their last digits depend on summation order."""
    moments = good_df.selectExpr(
        *(f"array(avg({signal}), stddev_pop({signal}))" for signal in rules.values())
    ).first()
    stats = [
        (round(mean or 0.0, 6), max(round(stddev or 0.0, 6), MIN_DEVIATION))
        for mean, stddev in moments
    ]
    return [
        {rule: mean + multiplier * stddev for rule, (mean, stddev) in zip(rules, stats)}
        for multiplier in CUTOFF_MULTIPLIERS
    ]


def _select_unpooled_strata(good_df: DataFrame, control: RiskControl) -> list[str]:
    """Return the largest strata that could each be certified with one false rejection, based on size alone."""
    sizes_df = (
        good_df.filter(F.col("stratum") != POOLED_STRATUM).groupBy("stratum").count()
    )
    largest = (
        sizes_df.orderBy(F.desc("count"), "stratum")
        .limit(control.max_strata + 1)
        .collect()
    )
    strata = [
        name
        for num_tests, (name, size) in enumerate(largest, 2)
        if binomial_tail(1, size, control.max_false_rejection)
        <= (1 - control.confidence) / num_tests
    ]
    if len(strata) > control.max_strata:
        raise ValueError(
            f"More than {control.max_strata:,} strata could have their own cutoffs: raise max_strata"
        )
    return strata


def _certify_cutoffs(
    bad_counts: np.ndarray,
    good_counts: np.ndarray,
    candidates: list[dict],
    max_risk: float,
    alpha: float,
) -> Certificate | None:
    """Return a certificate for the certified candidate with the fewest holdout errors, or None if none passes.

    `bad_counts` and `good_counts` are histograms of holdout documents by number of candidates passed.
    Ties go to the middle candidate, which leaves the largest margin.
    """
    trials = int(good_counts.sum())
    false_rejects = np.cumsum(good_counts)[:-1].tolist()
    false_accepts = bad_counts.sum() - np.cumsum(bad_counts)[:-1]
    certified_rejects = list(
        takewhile(
            lambda events: binomial_tail(events, trials, max_risk) <= alpha,
            false_rejects,
        )
    )
    if not certified_rejects:
        return None
    errors = false_accepts[: len(certified_rejects)] + certified_rejects
    best_indices = np.flatnonzero(errors == errors.min())
    index = best_indices[(len(best_indices) - 1) // 2]
    return Certificate(
        candidates[index],
        trials,
        false_rejects[index],
        rate_upper_bound(false_rejects[index], trials, alpha),
    )


def _build_pass_condition(
    cutoffs: Mapping[str, float], rules: Mapping[str, str]
) -> str:
    return " AND ".join(
        f"({rules[rule]}) <= {cutoff!r}D" for rule, cutoff in cutoffs.items()
    )


def _pooled_stratum(strata: list[str]) -> Column:
    return F.when(F.col("stratum").isin(strata), F.col("stratum")).otherwise(
        POOLED_STRATUM
    )

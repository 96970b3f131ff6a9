"""Toxicity grading with cumulative-link ordinal regression (McCullagh, 1980).

All grades share one linear score over a passage's `terms` and differ only in their threshold:
P(grade > k) = sigmoid(score - threshold k). Spark counts every term in the training sample. Any term can get a
weight, but the less credible its association with toxic texts, the more that weight is penalised (Zou, 2006).
Feature selection fits on full texts. It starts from the markers (terms with credibility 1) and adds terms to the
active set until no remaining candidate would improve the fit.

A text is scored by its highest-scoring window, so text length neither dilutes nor inflates a toxic passage. The
selected terms are therefore refitted on each training text's highest-scoring window. Scoring is a projection over
full texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wherewhen.functions.basics import lookup_value
from wherewhen.llm.ordinal import (
    SparseRows,
    DistributedSparseRows,
    exceedance_probabilities,
    fit_cumulative_link,
    iter_gradient_terms,
)
from wherewhen.llm.terms import Words, extract_all_features
from wherewhen.llm.texts import (
    map_texts,
    apply_text_udf,
    iter_text_slices,
    sanitize_text,
)
from wherewhen.runtime import (
    Counted,
    collect_bounded,
    column_names,
    collect_arrow_bounded,
    pin,
    checkpoint_and_count,
    compute_task_count,
    make_unique_column_name,
)

FEWEST_TASK_TEXTS, MOST_TASK_TEXTS = 500, 5_000

# Maximum number of feature matrix entries to collect to the driver. Above it, Spark runs each pass of the same fit.
MOST_ENTRIES = 3_000_000

EXAMPLE_SCHEMA = (
    "draw bigint, grade int, weight double, columns array<bigint>, values array<double>"
)
PREDICTION_SCHEMA = "severity double, grade int, p_toxic double, toxic boolean"


@dataclass(frozen=True)
class Training:
    """Training settings. Each grade is downsampled to at most about `sample_per_grade` documents and reweighted.

    A marker term is at least `min_ratio` times as frequent in toxic texts and has a G statistic of at least
    `min_evidence`, within one language or overall. A term below either threshold gets proportionally less credibility.
    If `flag_levels` is above 1, labels are treated as binary flags, and flagged texts are binned into that many
    quantile grades by the weighted density of the selected terms in their highest-scoring window.

    `max_grades` and `max_terms` limit what is collected to the driver. Exceeding them raises instead of truncating.
    """

    sample_per_grade: int = 10_000
    min_ratio: float = 10.0
    min_evidence: float = 15.0
    penalty: float = 0.05
    flag_levels: int = 1
    max_grades: int = 101
    max_terms: int = 500_000


class SeverityModel(NamedTuple):
    """Fitted terms, their weights (shared by all grades), the sorted grades, and the thresholds between grades."""

    terms: list[str]
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray


class _LabelledSample(NamedTuple):
    """Sorted text hashes (`draws`) of the training sample, with each text's label rank and sample weight."""

    draws: np.ndarray
    ranks: np.ndarray
    row_weights: np.ndarray


def fit_severity(
    docs: DataFrame, labels: DataFrame, grade_col: str, config: Training = Training()
) -> SeverityModel:
    """Fit on the documents whose `doc_id` has a `grade_col` value in `labels` (0 is harmless, higher is more toxic).

    Null labels are ignored. Identical texts are deduplicated, keeping the highest grade. If the labels contain
    only one grade, the model always predicts it; with no labels, it predicts 0. An optional `lang` column
    improves training for languages with few labels and is not required for scoring.
    """
    sample = _training_sample(docs, labels, grade_col, config)
    candidates = checkpoint_and_count(_candidate_terms(sample, config))
    markers = collect_arrow_bounded(
        candidates.rows.filter("credibility = 1"), config.max_terms, "terms"
    ).sort_by("term")
    examples = _build_examples(sample, markers)
    max_rows = 2 * config.max_grades * config.sample_per_grade
    label_table = collect_arrow_bounded(
        examples.drop("columns", "values"), max_rows, "examples"
    ).sort_by("draw")
    text_hashes, raw_grades, row_weights = (
        column.to_numpy() for column in label_table.columns
    )
    grades, ranks = np.unique(
        raw_grades.clip(0, 1) if config.flag_levels > 1 else raw_grades,
        return_inverse=True,
    )
    if len(grades) < 2:
        return SeverityModel(
            [], np.empty(0), grades if len(grades) else np.zeros(1, int), np.empty(0)
        )

    labelled = _LabelledSample(text_hashes, ranks, row_weights)
    terms, weights, thresholds = _select_terms(
        sample, candidates, markers, examples, labelled, config
    )
    credibility = terms["credibility"].to_numpy()
    features = _build_feature_matrix(
        _build_examples(sample, terms, weights * credibility), text_hashes
    )
    if config.flag_levels > 1:
        densities = features.sums_and_slopes(weights, thresholds, ranks, row_weights)[
            0
        ].round(9)
        bin_edges = np.quantile(
            densities[ranks > 0], np.arange(1, config.flag_levels) / config.flag_levels
        )
        grades, ranks = np.unique(
            ranks * (1 + np.searchsorted(bin_edges, densities)), return_inverse=True
        )
        thresholds = thresholds + np.arange(len(grades) - 1)
    warm_start = weights, thresholds
    weights, thresholds = fit_cumulative_link(
        features, len(terms), ranks, row_weights, config.penalty, warm_start
    )
    active = weights > 0
    return SeverityModel(
        terms["term"].filter(active).to_pylist(),
        (weights * credibility)[active],
        grades,
        thresholds,
    )


def predict_toxicity(text: Column, model: SeverityModel, cutoff: float = 0.5) -> Column:
    """Return a struct of the expected `severity`, the median `grade`, `p_toxic` = P(grade > 0), and a `toxic` flag.

    Texts with no model terms, including null and empty texts, get the baseline prediction from the thresholds.
    Each text is scored by its highest-scoring window, regardless of length. `toxic` is true only if
    `p_toxic` is strictly greater than `cutoff`.
    """
    terms = pa.array(model.terms, pa.string())

    def predict_batch(texts: pa.StringArray) -> pa.Array:
        features = Words.of(texts).find(terms).worst_features(model.weights)
        p_above = exceedance_probabilities(
            features.times(model.weights, len(texts)), model.thresholds
        )
        p_toxic = p_above[:, np.searchsorted(model.grades, 0, "right")].copy()
        severity = (-np.diff(p_above, axis=1) * model.grades).sum(axis=1)
        median = model.grades[(p_above[:, 1:] > 0.5).sum(axis=1)].astype(np.int32)
        return pa.StructArray.from_arrays(
            [severity, median, p_toxic, p_toxic > cutoff],
            column_names(PREDICTION_SCHEMA),
        )

    return apply_text_udf(predict_batch, PREDICTION_SCHEMA, text)


def score_toxicity(
    docs: DataFrame, model: SeverityModel, cutoff: float = 0.5
) -> DataFrame:
    """Add the `predict_toxicity` fields as columns, overwriting existing columns with the same names.

    Each row is scored independently on its full `text`. Duplicates are preserved, and empty input gives empty output.
    """
    tmp_col = make_unique_column_name(docs, "verdict")
    scored = docs.withColumn(tmp_col, predict_toxicity(F.col("text"), model, cutoff))
    return scored.withColumns(
        {name: F.col(tmp_col)[name] for name in column_names(PREDICTION_SCHEMA)}
    ).drop(tmp_col)


def drop_toxic(docs: DataFrame, model: SeverityModel, cutoff: float = 0.5) -> DataFrame:
    """Filter out the rows that `predict_toxicity` flags as toxic, leaving the other rows and the schema unchanged.

    Only `text` is read, so duplicates are kept or dropped together. Rows exactly at the cutoff are kept,
    and empty input gives empty output.
    """
    return docs.filter(~predict_toxicity(F.col("text"), model, cutoff)["toxic"])


def _training_sample(
    docs: DataFrame, labels: DataFrame, grade_col: str, config: Training
) -> DataFrame:
    """Return a pinned sample of (draw, text, lang, grade, weight). Labels are hash-sampled to bound the broadcast."""
    graded = labels.select(
        "doc_id", F.col(grade_col).cast("int").alias("grade")
    ).dropna()
    graded = graded.groupBy("doc_id").agg(F.max("grade").alias("grade"))
    graded = pin(graded.join(docs.select("doc_id"), "doc_id", "left_semi"))
    grade_counts = collect_bounded(
        graded.groupBy("grade").count(), config.max_grades, "grades"
    )
    weights = {
        grade: max(1.0, count / config.sample_per_grade)
        for grade, count in grade_counts
    }
    sampled = graded.withColumn(
        "weight", lookup_value(F.col("grade").cast("string"), weights, "double")
    )
    sampled = sampled.filter(
        F.shiftrightunsigned(F.xxhash64("doc_id"), 1) * F.col("weight")
        <= float(1 << 63)
    )
    lang = sanitize_text(F.col("lang")) if "lang" in docs.columns else F.lit("")
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        sanitize_text(F.col("text")).alias("text"),
        lang.alias("lang"),
    )
    # Deduplicate on the text hash so that only one copy of each text is shuffled.
    texts = texts.join(F.broadcast(sampled), "doc_id")
    texts = pin(
        texts.selectExpr(
            "*", "xxhash64(text) AS draw", "monotonically_increasing_id() AS row"
        )
    )
    agg_exprs = (
        "min(row) AS row",
        "max(lang) AS lang",
        "max(grade) AS grade",
        "min(weight) AS weight",
    )
    deduplicated = checkpoint_and_count(
        texts.groupBy("draw").agg(*map(F.expr, agg_exprs))
    )
    num_tasks = compute_task_count(
        docs.sparkSession, deduplicated.size, FEWEST_TASK_TEXTS, MOST_TASK_TEXTS
    )
    return pin(
        texts.select("row", "text")
        .join(deduplicated.lookup(), "row")
        .repartition(num_tasks)
    )


def _select_terms(
    sample: DataFrame,
    candidates: Counted,
    terms: pa.Table,
    examples: DataFrame,
    labelled: _LabelledSample,
    config: Training,
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Run active-set selection on full texts, starting from `terms`. Return the best terms, weights and thresholds."""
    warm_start = None
    labels = (labelled.ranks, labelled.row_weights)
    while True:
        features = _build_feature_matrix(examples, labelled.draws)
        weights, thresholds = fit_cumulative_link(
            features, len(terms), *labels, config.penalty, warm_start
        )
        scores, _, _ = features.sums_and_slopes(weights, thresholds, *labels)
        grad_up, grad_down = iter_gradient_terms(scores, thresholds, *labels)
        # A zero weight is optimal unless the gain exceeds the penalty. Also add borderline terms to save passes.
        shortlist = _term_gradients(
            sample, candidates, labelled.draws, grad_up - grad_down
        ).filter(F.col("gain") > config.penalty / 2)
        shortlist = collect_arrow_bounded(shortlist, config.max_terms, "terms").sort_by(
            "term"
        )
        new_terms = shortlist.filter(
            pc.invert(pc.is_in(shortlist["term"], terms["term"].combine_chunks()))
        )
        if not (new_terms["gain"].to_numpy() > config.penalty).any():
            return terms.filter(weights > 0), weights[weights > 0], thresholds
        terms = pa.concat_tables(
            [terms, new_terms.drop_columns("gain").cast(terms.schema)]
        )
        examples = _build_examples(sample, terms)
        warm_start = (np.append(weights, np.zeros(len(new_terms))), thresholds)


def _candidate_terms(sample: DataFrame, config: Training) -> DataFrame:
    """Return (term, credibility) for terms in toxic texts. Weights are non-negative, so other terms would get zero.

    Evidence is Dunning's log-likelihood ratio. It is computed per language as well as overall, so that
    high-volume languages do not dilute it.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                lang_batch = batch.filter(pc.equal(batch["lang"], lang))
                for rows, texts in iter_text_slices(lang_batch["text"]):
                    terms, features = extract_all_features(texts)
                    is_toxic = lang_batch["grade"][rows].to_numpy()[features.row] > 0
                    freqs = [
                        np.bincount(features.column[mask], minlength=len(terms))
                        for mask in (is_toxic, ~is_toxic)
                    ]
                    yield pa.record_batch(
                        [terms, pa.repeat(lang, len(terms)), *freqs],
                        column_names(schema),
                    )

    schema = "term string, lang string, toxic bigint, clean bigint"
    # Rows aggregated across all languages have a null `lang`.
    counts = map_texts(sample, count_terms, schema).groupingSets(
        [["term", "lang"], ["term"]], "term", "lang"
    )
    counts = counts.agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    ).filter("toxic > 0")
    totals = sample.rollup("lang").agg(
        F.expr("count_if(grade > 0)"), F.expr("count_if(grade <= 0)")
    )
    totals = checkpoint_and_count(
        totals.toDF("among", "all_toxic", "all_clean").filter("all_clean > 0")
    )
    toxic, clean, all_toxic, all_clean = map(
        F.col, ("toxic", "clean", "all_toxic", "all_clean")
    )
    # Yates's correction shifts counts up to 0.5 towards their expected values, as small counts overstate the evidence.
    excess = toxic - (toxic + clean) * all_toxic / (all_toxic + all_clean)
    correction = F.greatest(F.lit(-0.5), F.least(F.lit(0.5), excess))
    alt_loglik = _log_likelihood(toxic - correction, all_toxic) + _log_likelihood(
        clean + correction, all_clean
    )
    evidence = 2 * (alt_loglik - _log_likelihood(toxic + clean, all_toxic + all_clean))
    ratio_score = _capped_ratio(toxic / all_toxic, config.min_ratio * clean / all_clean)
    credibility = F.max(
        ratio_score * _capped_ratio(evidence, F.lit(config.min_evidence))
    ).alias("credibility")
    return (
        counts.join(totals.lookup(), F.expr("lang <=> among"))
        .groupBy("term")
        .agg(credibility)
    )


def _log_likelihood(successes: Column, trials: Column) -> Column:
    return sum(
        F.coalesce(count * F.ln(count / trials), F.lit(0.0))
        for count in (successes, trials - successes)
    )


def _capped_ratio(value: Column, target: Column) -> Column:
    return F.least(F.lit(1.0), F.try_divide(value, target))


def _build_examples(
    sample: DataFrame, terms: pa.Table, weights: np.ndarray | None = None
) -> DataFrame:
    """Extract and pin the features of each full text, or of its highest-scoring window if `weights` is given.

    Features are scaled by credibility so that a single penalty applies to all terms.
    """
    vocabulary = terms["term"].combine_chunks().cast(pa.string())
    credibility = terms["credibility"].to_numpy()

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_slices(batch["text"]):
                matches = Words.of(texts).find(vocabulary)
                row, column, value = (
                    matches.whole_features()
                    if weights is None
                    else matches.worst_features(weights)
                )
                offsets = pa.array(
                    np.searchsorted(row, np.arange(len(texts) + 1)), pa.int32()
                )
                lists = [
                    pa.ListArray.from_arrays(offsets, values)
                    for values in (column, value * credibility[column])
                ]
                passthrough = [
                    batch[name][rows] for name in ("draw", "grade", "weight")
                ]
                yield pa.record_batch(
                    [*passthrough, *lists], column_names(EXAMPLE_SCHEMA)
                )

    return pin(map_texts(sample, featurize, EXAMPLE_SCHEMA))


def _build_feature_matrix(
    examples: DataFrame, text_hashes: np.ndarray
) -> SparseRows | DistributedSparseRows:
    if examples.selectExpr("sum(size(columns))").first()[0] > MOST_ENTRIES:
        return DistributedSparseRows(examples, text_hashes)
    return SparseRows.of(examples.toArrow().sort_by("draw"))


def _term_gradients(
    sample: DataFrame,
    candidates: Counted,
    text_hashes: np.ndarray,
    residuals: np.ndarray,
) -> DataFrame:
    """Return (term, credibility, gain), where gain is the log-likelihood gradient from the per-text `residuals`."""

    def sum_gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_slices(batch["text"]):
                terms, (row, column, value) = extract_all_features(texts)
                slice_residuals = residuals[
                    np.searchsorted(text_hashes, batch["draw"][rows].to_numpy())
                ]
                gains = pa.array(
                    np.bincount(column, value * slice_residuals[row], len(terms)),
                    pa.float64(),
                )
                yield pa.record_batch([terms, gains], ["term", "gain"])

    gains = (
        map_texts(sample, sum_gains, "term string, gain double")
        .groupBy("term")
        .agg(F.sum("gain").alias("gain"))
    )
    return gains.join(candidates.lookup(), "term").selectExpr(
        "term", "credibility", "credibility * gain AS gain"
    )

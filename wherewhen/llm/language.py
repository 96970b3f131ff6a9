"""Language identification by interpolated Kneser-Ney character models (Kneser and Ney, 1995; Chen and Goodman, 1999).

Spark counts the n-grams of all training texts and derives the continuation counts and discounts. Each
language's model is stored in the shared folder as two `hash_tables` that map sorted hashes to weights.
The predicted language is the one whose model has the lowest cross-entropy in bits per character. A tenth of the
training texts is held out to calibrate the confidence score and each language's rejection threshold.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wherewhen.functions.ranking import category_to_label
from wherewhen.llm.hash_tables import HashTable, write_hash_tables
from wherewhen.llm.texts import (
    to_byte_buffer,
    map_texts,
    factorize,
    apply_text_udf,
    iter_text_slices,
    sanitize_text,
)
from wherewhen.runtime import (
    column_names,
    collect_arrow_bounded,
    make_temp_path,
    pin,
    checkpoint_and_count,
    make_unique_column_name,
)

log = logging.getLogger(__name__)

UNDETERMINED = "und"
SPACE = np.uint32(ord(" "))
NUM_CODE_POINTS = 0x110000
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Costs are summed in fixed point, in units of 1 / UNITS_PER_BIT bits, so that scores do not depend on batching.
UNITS_PER_BIT = 1 << 20
CHUNK_CHARACTERS = 1 << 21

# Number of slices whose n-gram counts a task pre-aggregates before returning them to Spark.
MAX_SUMMED_SLICES = 32

# Calibration builds a cross-entropy histogram with bins of 1/50 bit, and grid-searches these log-likelihood scales.
BINS_PER_BIT = 50
ENTROPY_BINS = 32 * BINS_PER_BIT
INVERSE_TEMPERATURES = tuple(2 ** (-step / 2) for step in range(16))

PREDICTION_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, rejected boolean"
)

# One language's model: the discounted probabilities of its n-grams, and the back-off weights of their contexts.
NgramTables = tuple[HashTable, HashTable]


@dataclass(frozen=True)
class LanguageModels:
    """Fitted models, sorted by language name. `last_bins` holds each language's highest accepted cross-entropy bin."""

    order: int
    languages: list[str]
    tables: list[NgramTables]
    last_bins: np.ndarray
    sharpness: float = 1.0


def fit_language_models(
    docs: DataFrame,
    order: int = 4,
    max_grams: int | None = None,
    reject_rate: float = 0.01,
    folder: str | None = None,
) -> LanguageModels:
    """Fit one model per language from `text` and `lang`. Rows with a null language or no letters are ignored.

    By default all n-grams are counted and stored, using at most 32 bytes each. If they exceed `max_grams`,
    a warning is logged, the rarest n-grams are pruned from the languages and orders that have the most, and
    their probability mass goes to the lower-order n-grams. The expected rejection rate for new texts in a known
    language is at most `reject_rate`; a language with too few calibration texts to guarantee that rejects none.
    The models are written to `folder`, which defaults to a new path in the shared folder.
    """
    is_calibration = F.pmod(F.xxhash64("text"), F.lit(10)) == 0
    labelled = docs.select(
        F.col("lang").cast("string"), sanitize_text(F.col("text")).alias("text")
    )
    labelled = labelled.filter("lang IS NOT NULL").withColumn(
        "calibrates", is_calibration
    )
    ngrams = pin(_smooth_counts(_count_ngrams(labelled, order), order, max_grams))
    uses_holdout = dict(ngrams.select("lang", "apart").distinct().collect())
    languages = sorted(uses_holdout)
    entries = _build_table_entries(ngrams, languages, order)
    folder = folder or make_temp_path(docs.sparkSession, "language-models")
    tables = list(batched(write_hash_tables(entries, 2 * len(languages), folder), 2))
    models = LanguageModels(
        order, languages, tables, np.full(len(languages), ENTROPY_BINS)
    )
    holdout_languages = [language for language in languages if uses_holdout[language]]
    holdout = labelled.filter(
        F.col("calibrates") & F.col("lang").isin(holdout_languages)
    )
    return (
        _calibrate_models(models, holdout, reject_rate) if holdout_languages else models
    )


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add or replace the `PREDICTION_SCHEMA` columns, computed from each row's `text` without a shuffle.

    `lang_pred` is the language with the lowest `cross_entropy` in bits per character; ties are broken by name.
    `score` is its calibrated probability among the known languages. `rejected` flags a text that exceeds
    that language's threshold. A text that is null or has no letters is labelled `und`, scores 0 and is rejected,
    as is every text if no language was fitted. Long texts are not truncated. Rows are scored
    independently, so duplicates are preserved and empty input gives empty output.
    """

    def predict(texts: pa.StringArray) -> pa.Array:
        bits, lengths = compute_text_costs(texts, models.tables, models.order)
        is_scorable = (lengths > 0) & bool(models.languages)
        bits = np.column_stack([bits, np.where(is_scorable, np.inf, -1.0)])
        best_index = bits.argmin(axis=1)
        entropy = bits.min(axis=1) / np.maximum(lengths, 1)
        score = is_scorable / _relative_likelihoods(bits, models.sharpness).sum(axis=1)
        rejected = _entropy_bin(entropy) > np.append(models.last_bins, -1)[best_index]
        labels = pa.array([*models.languages, UNDETERMINED]).take(best_index)
        columns = labels, score, pa.array(entropy, mask=~is_scorable), rejected
        return pa.StructArray.from_arrays(columns, column_names(PREDICTION_SCHEMA))

    prediction_col = make_unique_column_name(docs, "verdict")
    scored = docs.withColumn(
        prediction_col, apply_text_udf(predict, PREDICTION_SCHEMA, F.col("text"))
    )
    return scored.withColumns(
        {name: F.col(prediction_col)[name] for name in column_names(PREDICTION_SCHEMA)}
    ).drop(prediction_col)


def compute_text_costs(
    texts: pa.StringArray, tables: list[NgramTables], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's negative log-likelihood in bits under each model, and its number of predicted characters."""
    costs = np.zeros((len(texts), len(tables)), np.int64)
    lengths = np.zeros(len(texts), np.int64)
    for ngrams, ngram_ids, offsets in _iter_distinct_ngrams(texts, order):
        nonempty_rows = np.flatnonzero(np.diff(offsets))
        lengths += np.diff(offsets)
        suffixes = [ngrams[:, start:] for start in reversed(range(order))]
        (suffix_hashes, suffix_ids), (context_hashes, context_ids) = (
            np.unique(
                [_hash_ngrams(suffix[:, :stop]) for suffix in suffixes],
                return_inverse=True,
            )
            for stop in (None, -1)
        )
        for language_index, (prob_table, backoff_table) in enumerate(tables):
            probability = 1 / NUM_CODE_POINTS
            for discounted, backoff in zip(
                prob_table.find(suffix_hashes, 0.0)[suffix_ids],
                backoff_table.find(context_hashes, 1.0)[context_ids],
            ):
                probability = discounted + backoff * probability
            ngram_costs = np.rint(-UNITS_PER_BIT * np.log2(probability)).astype(
                np.int64
            )
            costs[nonempty_rows, language_index] += np.add.reduceat(
                ngram_costs[ngram_ids], offsets[nonempty_rows]
            )
    return costs / UNITS_PER_BIT, lengths


def _count_ngrams(labelled: DataFrame, order: int) -> DataFrame:
    """Return (lang, apart, gram, count). A language with only calibration texts trains on them, with `apart` false."""

    def count_per_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            keys = (
                pa.table(batch)
                .drop_columns("text")
                .append_column("row", [np.arange(len(batch))])
            )
            groups = keys.group_by(["lang", "calibrates"], use_threads=False).aggregate(
                [("row", "list")]
            )
            for group in groups.to_pylist():
                for _, texts in iter_text_slices(batch["text"].take(group["row_list"])):
                    for ngrams, ngram_ids, _ in _iter_distinct_ngrams(texts, order):
                        key_columns = {
                            name: pa.repeat(group[name], len(ngrams))
                            for name in ("lang", "calibrates")
                        }
                        yield pa.table(
                            key_columns
                            | {
                                "gram": ngrams.view(f"U{order}")[:, 0],
                                "n": np.bincount(ngram_ids),
                            }
                        )

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for slice_counts in batched(count_per_slice(batches), MAX_SUMMED_SLICES):
            grouped = pa.concat_tables(slice_counts).group_by(
                ["lang", "calibrates", "gram"], use_threads=False
            )
            yield from grouped.aggregate([("n", "sum")]).rename_columns(
                {"n_sum": "count"}
            ).to_batches()

    counts = map_texts(
        labelled,
        compute_partial_counts,
        "lang string, calibrates boolean, gram string, count bigint",
    )
    counts = pin(
        counts.groupBy("lang", "calibrates", "gram").agg(F.sum("count").alias("count"))
    )
    languages = checkpoint_and_count(
        counts.groupBy("lang").agg(F.expr("bool_or(NOT calibrates) AS apart"))
    )
    return (
        counts.join(languages.lookup(), "lang")
        .filter("calibrates != apart")
        .select("lang", "apart", "gram", "count")
    )


def _smooth_counts(counts: DataFrame, order: int, max_grams: int | None) -> DataFrame:
    """Compute the `discounted` probability of each stored n-gram. Lower orders use continuation counts."""
    counts_by_order = [counts]
    for _ in range(order - 1):
        counts_by_order.append(
            counts_by_order[-1]
            .groupBy("lang", "apart", F.expr("substring(gram, 2) AS gram"))
            .count()
        )
    ngrams = pin(
        reduce(DataFrame.unionByName, counts_by_order).withColumn(
            "level", F.length("gram")
        )
    )

    # Truncate counts to their three most significant bits, which leaves at most 250 distinct values.
    truncated_count = F.expr(
        "count & shiftleft(-1L, greatest(length(bin(count)) - 3, 0)) AS count"
    )
    rank = F.sum("grams").over(
        Window.partitionBy("lang", "level").orderBy(F.desc("count"))
    )
    count_histogram = pin(
        ngrams.groupBy("lang", "level", truncated_count)
        .agg(F.count("*").alias("grams"))
        .withColumn("rank", rank)
    )
    is_stored = (
        F.lit(True)
        if max_grams is None
        else F.col("rank") <= _max_stored_rank(count_histogram, max_grams)
    )
    n1, n2 = (
        F.sum(F.when(F.col("count") == frequency, F.col("grams")).otherwise(0)) + 1
        for frequency in (1, 2)
    )
    smoothing_params = count_histogram.withColumn("stored", is_stored).groupBy(
        "lang", "level"
    )
    discount = (n1 / (n1 + 2 * n2)).alias("discount")
    smoothing_params = smoothing_params.agg(
        discount, F.expr("min(count) FILTER (WHERE stored) AS least")
    )

    # Window partitions are bounded: a context has at most one n-gram per Unicode letter.
    context_total = F.sum("count").over(
        Window.partitionBy("lang", F.expr("left(gram, level - 1)"))
    )
    stored_ngrams = (
        ngrams.withColumn("total", context_total)
        .join(checkpoint_and_count(smoothing_params).lookup(), ["lang", "level"])
        .filter("count >= least")
    )
    return stored_ngrams.selectExpr(
        "lang", "apart", "gram", "(count - discount) / total AS discounted"
    )


def _max_stored_rank(count_histogram: DataFrame, max_grams: int) -> int:
    """Return the n-gram limit per language and order. Budget unused by small groups goes to the large ones."""
    by_rank = count_histogram.groupBy(
        F.least("rank", F.lit(max_grams + 1)).alias("rank")
    ).agg(F.sum("grams").alias("grams"))
    by_rank = collect_arrow_bounded(by_rank, max_grams + 1, "ranks").sort_by("rank")
    ranks = np.append(0, by_rank["rank"])
    totals = np.append(0, by_rank["grams"]).cumsum()
    cutoff = np.searchsorted(totals, max_grams, "right") - 1
    if totals[-1] > max_grams:
        log.warning(
            "Storing %s of %s n-grams; raise max_grams for all",
            f"{totals[cutoff]:,}",
            f"{totals[-1]:,}",
        )
    return int(ranks[cutoff])


def _build_table_entries(
    ngrams: DataFrame, languages: list[str], order: int
) -> DataFrame:
    """Return (table, hash, value) rows for each language's `NgramTables`, numbered consecutively."""

    def hash_keys(keys: pa.StringArray) -> pa.Array:
        # Left-pad shorter keys with zeros, which does not change their hashes.
        return pa.array(
            _hash_ngrams(
                _code_points(pc.utf8_lpad(keys, order, "\0")).reshape(-1, order)
            )
        )

    ngrams = ngrams.withColumn(
        "table", 2 * category_to_label(F.col("lang"), languages)
    ).select("table", "gram", "discounted")
    backoff_weight = F.greatest(1 - F.sum("discounted"), F.lit(np.finfo(float).eps))
    contexts = ngrams.groupBy(
        F.col("table") + 1, F.expr("left(gram, length(gram) - 1)")
    ).agg(backoff_weight)
    entries = ngrams.union(contexts).toDF("table", "key", "value")
    return entries.select(
        "table",
        apply_text_udf(hash_keys, "bigint", F.col("key")).alias("hash"),
        "value",
    )


def _calibrate_models(
    models: LanguageModels, holdout: DataFrame, reject_rate: float
) -> LanguageModels:
    """Fit the inverse temperature (`sharpness`) by Brier score, and each language's conformal cross-entropy threshold."""
    languages, order = models.languages, models.order
    error_cols = [f"error_{step}" for step in range(len(INVERSE_TEMPERATURES))]

    def compute_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            true_labels = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            for rows, texts in iter_text_slices(batch["text"]):
                bits, lengths = compute_text_costs(texts, models.tables, order)
                true_index = np.arange(len(texts)), true_labels[rows]
                columns = {
                    "language": true_index[1],
                    "bin": _entropy_bin(bits[true_index] / np.maximum(lengths, 1)),
                }
                for name, sharpness in zip(error_cols, INVERSE_TEMPERATURES):
                    residuals = _relative_likelihoods(bits, sharpness)
                    residuals /= residuals.sum(axis=1, keepdims=True)
                    residuals[true_index] -= 1
                    columns[name] = np.rint(
                        UNITS_PER_BIT * np.square(residuals).sum(axis=1)
                    ).astype(np.int64)
                yield pa.record_batch(columns).filter(lengths > 0)

    schema = "language int, bin bigint, " + ", ".join(
        f"{name} bigint" for name in error_cols
    )
    metrics = map_texts(holdout, compute_metrics, schema)
    totals = metrics.groupBy("language", "bin").agg(
        F.count("*").alias("texts"), *(F.sum(c).alias(c) for c in error_cols)
    )
    totals = collect_arrow_bounded(
        totals, len(languages) * (ENTROPY_BINS + 1), "calibration bins"
    )
    histogram = np.zeros((len(languages), ENTROPY_BINS + 1), np.int64)
    histogram[totals["language"], totals["bin"]] = totals["texts"]
    quantile_ranks = np.ceil(
        (histogram.sum(axis=1, keepdims=True) + 1) * (1 - reject_rate)
    )
    sharpness = INVERSE_TEMPERATURES[
        np.argmin([totals[name].to_numpy().sum() for name in error_cols])
    ]
    return replace(
        models,
        last_bins=(histogram.cumsum(axis=1) < quantile_ranks).sum(axis=1),
        sharpness=sharpness,
    )


def _iter_distinct_ngrams(
    texts: pa.StringArray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield, per chunk, the distinct n-grams as rows of code points, each occurrence's row index, and the text offsets.

    Texts are normalised to lower-case words of letters and marks, each followed by one space.
    """
    lowered = pc.if_else(
        pc.match_substring_regex(texts, r"\pL"), pc.utf8_lower(texts), ""
    )
    padded = pc.binary_join_element_wise(" " * order, lowered, " ", "")
    points = _code_points(padded)
    lengths = pc.utf8_length(padded).to_numpy()
    letter_lookup = np.zeros(NUM_CODE_POINTS, bool)
    letter_lookup[points] = True
    alphabet = np.flatnonzero(letter_lookup)
    letter_lookup[alphabet] = pc.match_substring_regex(
        pa.array(map(chr, alphabet), pa.string()), r"[\pL\pM]"
    )

    is_letter = letter_lookup[points]
    starts = np.cumsum(lengths) - lengths
    is_predicted = is_letter | np.roll(is_letter, 1)
    offsets = np.append(
        0, np.cumsum(np.add.reduceat(is_predicted, starts, dtype=np.int32))
    )
    keep_mask = is_predicted.copy()
    keep_mask[starts[:, None] + np.arange(order)] = True
    windows = sliding_window_view(np.where(is_letter, points, SPACE)[keep_mask], order)
    is_predicted = is_predicted[keep_mask][order - 1 :]
    for start in range(0, len(windows), CHUNK_CHARACTERS):
        chunk = slice(start, start + CHUNK_CHARACTERS)
        if len(positions := np.flatnonzero(is_predicted[chunk])):
            distinct_hashes, ngram_ids = factorize(
                _hash_ngrams(windows[chunk])[positions]
            )
            distinct_positions = np.empty(len(distinct_hashes), np.int64)
            distinct_positions[ngram_ids] = positions
            yield windows[chunk][distinct_positions], ngram_ids, offsets.clip(
                0, len(positions)
            )
            offsets = offsets - len(positions)


def _code_points(texts: pa.StringArray) -> np.ndarray:
    return np.frombuffer(
        str(to_byte_buffer(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
    )


def _hash_ngrams(points: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(points), np.uint64)
    for column in points.T:
        hashes += column
        hashes *= HASH_MULTIPLIER
    return (hashes ^ (hashes >> np.uint64(32))).view(np.int64)


def _relative_likelihoods(bits: np.ndarray, sharpness: float) -> np.ndarray:
    return np.exp2(sharpness * (bits.min(axis=1, keepdims=True) - bits))


def _entropy_bin(entropy: np.ndarray) -> np.ndarray:
    return (entropy * BINS_PER_BIT).astype(np.int64).clip(0, ENTROPY_BINS)

"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source first contributes as many full epochs as fit in its target. The remainder is sampled in order of
sampling key: an exponential random draw divided by a quality weight, so higher-quality documents tend to be
selected first. Cumulative sums are computed over key strata, and then over the documents in the single stratum
where the target is reached. This avoids sorting a whole source in one task or shuffling the document text.

The implementation uses only built-in DataFrame functions.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wherewhen.functions.basics import collection_literal, lookup_value
from wherewhen.llm.texts import WORD_PATTERN, sanitize_text
from wherewhen.operators.joins import join_with_key_counts
from wherewhen.operators.ordering import POSITION, number_rows
from wherewhen.runtime import Counted, pin, checkpoint_and_count

# Quality weights are clamped to [1 / ratio, ratio]. Null, NaN, zero and negative weights get the lower bound.
MAX_QUALITY_RATIO = 1e9

# Takes a DataFrame with one row per `source` and adds a `weight` column.
WeightFunction = Callable[[DataFrame], DataFrame]


def fixed_weights(weights: Mapping[str, float], default: float = 0.0) -> WeightFunction:
    """Return a weight function that looks up weights by source name. Unlisted and null sources get `default`."""
    if min(default, *weights.values(), 0) < 0:
        raise ValueError("Weights must not be negative")
    return lambda sources_df: sources_df.withColumn(
        "weight",
        F.coalesce(
            lookup_value(F.col("source"), weights, "double"), F.lit(float(default))
        ),
    )


def cycled_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a weight function that assigns `weights` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        numbered_df = number_rows(sources_df, F.asc_nulls_last("source")).rows
        weight_index = (F.col(POSITION) % len(weights)).cast("int")
        return numbered_df.withColumn(
            "weight",
            F.get(collection_literal(list(weights), "array<double>"), weight_index),
        ).drop(POSITION)

    return assign_weights


def word_count() -> Column:
    """Return the number of words in the `text` column."""
    return F.regexp_count(sanitize_text(F.col("text")), F.lit(WORD_PATTERN))


def prose_weight() -> Column:
    """Return a quality weight based only on `text`: 1 for plain prose, and about 0.15 if symbols follow every word."""
    text = sanitize_text(F.col("text"))
    return 1 / (
        1
        + 50
        * (F.regexp_count(text, F.lit("[#*$%&|<>!]+")) / (F.octet_length(text) + 1))
    )


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for a data mixture. `size` and `quality` build expressions over the document columns.

    A total of `budget` times the corpus size is allocated to sources by weight. Each target is capped at
    `max_epochs` times the source size, and the excess is redistributed to the other sources by weight.
    """

    weigh: WeightFunction
    budget: float = 1.0
    max_epochs: int = 3
    size: Callable[[], Column] = word_count
    quality: Callable[[], Column] = prose_weight
    seed: int = 42


def mix_report(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return `doc_id`, `size`, `source_size`, `target`, `taken` (sampled size), `copies` and `source` for each row.

    Documents are never split, so a source can miss its target by up to half a document. Null sources form
    their own group, and a source of size 0 contributes nothing. Null or negative sizes count as 0. Rows with
    the same ID, text and quality share a sampling key and are selected or skipped together. Null or empty
    text has size 0, long text is not truncated, and empty input produces no rows.
    """
    sampling_keys = checkpoint_and_count(
        _build_sampling_keys(docs, config, F.col("doc_id"))
    )
    return _with_copy_counts(
        sampling_keys.rows, _build_sampling_plan(sampling_keys, config)
    ).selectExpr(
        "row AS doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "origin.source",
    )


def mix_documents(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Repeat each row `copies` times (see `mix_report`), preserving all input columns regardless of their names."""
    keyed_df = _build_sampling_keys(docs, config, F.struct("*"))
    sampling_keys = checkpoint_and_count(keyed_df.drop("row"))
    copies = F.array_repeat(F.lit(True), F.col("copies").cast("int"))
    return (
        _with_copy_counts(keyed_df, _build_sampling_plan(sampling_keys, config))
        .select("row", F.explode(copies))
        .select("row.*")
    )


def _build_sampling_keys(
    docs: DataFrame, config: MixtureConfig, payload: Column
) -> DataFrame:
    """Select `row`, `size`, the sampling `key` and `origin`, which wraps the source in a struct for null-safe joins."""
    doc_hash = F.xxhash64(F.lit(config.seed), "doc_id", "text")
    uniform = (F.shiftrightunsigned(doc_hash, 12) + 0.5) / float(1 << 52)
    quality = F.nanvl(config.quality().cast("double"), F.lit(0.0))
    quality = F.least(
        F.greatest(quality, F.lit(1 / MAX_QUALITY_RATIO)), F.lit(MAX_QUALITY_RATIO)
    )
    return docs.select(
        payload.alias("row"),
        F.struct(F.col("source").cast("string").alias("source")).alias("origin"),
        F.greatest(config.size().cast("bigint"), F.lit(0)).alias("size"),
        (-F.ln(uniform) / quality).alias("key"),
    )


def _build_sampling_plan(sampling_keys: Counted, config: MixtureConfig) -> Counted:
    """Compute each source's `target`, number of full `epochs`, and cutoff `last_key` for the partial epoch."""
    sources_df = sampling_keys.rows.groupBy("origin").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    targets_df = _with_targets(
        config.weigh(pin(sources_df.withColumn("source", F.col("origin.source")))),
        config,
    )
    targets_df = targets_df.withColumn(
        "epochs", F.expr("coalesce(floor(try_divide(target, source_size)), 0)")
    )
    remainders_df = targets_df.selectExpr(
        "origin", "target - epochs * source_size AS wanted"
    )

    # The density of ln(key) is below 1/e regardless of the weights, which bounds the size of each stratum.
    stratified_df = sampling_keys.rows.withColumn(
        "stratum", F.floor(F.ln("key") * (math.isqrt(sampling_keys.size) // 16 + 1))
    )
    strata_df = stratified_df.groupBy("origin", "stratum").agg(
        F.sum("size").alias("size")
    )
    cutoff_strata = checkpoint_and_count(
        _find_cutoff(strata_df.join(remainders_df, "origin"), "stratum").drop("size")
    )
    candidates_df = stratified_df.join(cutoff_strata.lookup(), ["origin", "stratum"])
    cutoffs_df = _find_cutoff(
        candidates_df.groupBy("origin", "wanted", "key").agg(
            F.sum("size").alias("size")
        ),
        "key",
    )
    cutoffs_df = cutoffs_df.selectExpr(
        "origin", "key AS last_key", "2 * wanted >= size AS takes_last"
    )
    plan_df = targets_df.select(
        "origin", "documents", "source_size", "target", "epochs"
    ).join(cutoffs_df, "origin", "left")
    return checkpoint_and_count(plan_df)


def _with_targets(sources_df: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add the `target` column by iteratively capping sources at their limit and redistributing the remaining budget."""
    weight = F.col("weight")
    limit = F.col("source_size") * float(config.max_epochs)
    is_capped, prev_n_capped = F.lit(False), -1
    while True:
        agg_exprs = (
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, limit)),
            F.sum(F.when(~is_capped, weight)),
        )
        corpus_size, n_capped, capped_size, uncapped_weight = (
            total or 0 for total in sources_df.agg(*agg_exprs).first()
        )
        if not uncapped_weight:
            return sources_df.withColumn(
                "target", F.when(is_capped, limit).otherwise(0.0)
            )
        allocation = (
            weight * (config.budget * corpus_size - capped_size) / uncapped_weight
        )
        if n_capped <= prev_n_capped:
            return sources_df.withColumn(
                "target", F.when(is_capped, limit).otherwise(F.least(allocation, limit))
            )
        is_capped = allocation > limit
        prev_n_capped = n_capped


def _find_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Return the row per source where cumulative `size` reaches `wanted`, with `wanted` reduced by preceding rows."""
    preceding_size = F.sum("size").over(
        Window.partitionBy("origin").orderBy(order_col)
    ) - F.col("size")
    return df.withColumn("wanted", F.col("wanted") - preceding_size).filter(
        "wanted > 0 AND wanted <= size"
    )


def _with_copy_counts(keyed_df: DataFrame, plan: Counted) -> DataFrame:
    joined_df = join_with_key_counts(
        keyed_df, plan, ["origin"], "documents", F.col("key")
    )
    return joined_df.withColumn(
        "copies",
        F.expr("epochs + IF(key < last_key OR key = last_key AND takes_last, 1, 0)"),
    )

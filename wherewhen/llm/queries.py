"""Predefined queries with production settings over a data directory's `documents`, `labels` and `embeddings` tables."""

import hashlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wherewhen.functions.basics import collection_literal
from wherewhen.llm.language import fit_language_models, identify_languages
from wherewhen.llm.license_rules import BASIC_PHRASE_RULES
from wherewhen.llm.licenses import scan_licenses
from wherewhen.llm.mixing import MixtureConfig, cycled_weights, mix_report
from wherewhen.llm.packing import chunk_documents, pack_chunks
from wherewhen.llm.quality import evaluate_quality
from wherewhen.llm.secret_scan import RANDOM_KIND, RULES, SecretScanner, find_secrets
from wherewhen.llm.sharding import assign_shards, write_shards
from wherewhen.llm.simhash import SimHash, near_duplicate_groups
from wherewhen.llm.token_files import read_token_files, write_token_files
from wherewhen.llm.tokens import Vocabulary, tokenizer_file
from wherewhen.llm.toxicity import SeverityModel, Training, fit_severity, score_toxicity
from wherewhen.llm.vector_codes import encode_vector, fit_codebooks
from wherewhen.llm.vectors import Vectors, is_valid_vector, quantize
from wherewhen.llm.whitening import fit_whitening, identity_error, whitened
from wherewhen.operators.joins import join_with_key_counts
from wherewhen.queries.inputs import resolve_output_folder
from wherewhen.runtime import pin, checkpoint_and_count, repartition_to_cores
from wherewhen.sources.tables import read_table

SIMHASH = SimHash(shingle_words=3, max_distance=3)
MIXTURE = MixtureConfig(cycled_weights((5, 2, 1)), budget=1.0, max_epochs=3)
NUM_SHARDS = 64
WHITENED_COMPONENTS = 4

# Quantization steps per unit of an embedding value.
WHITENING_GRID, CODE_GRID = 256, 1024


def secret_scanner(whole_matches: bool = False) -> SecretScanner:
    """Return a secret scanner that uses the byte-level BPE vocabulary."""
    return SecretScanner(
        tokenizer_file("byte_bpe_50k.tiktoken"), whole_matches=whole_matches
    )


def sequence_vocabulary() -> Vocabulary:
    """Return the vocabulary used for training sequences."""
    return Vocabulary(tokenizer_file("byte_bpe_50k.json"), end_id=0)


def severity_model(spark: SparkSession, data_dir: str) -> SeverityModel:
    """Fit a model with three grades: harmless, mild and severe. Labels are binary, so the last two are derived."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return fit_severity(docs, labels, "toxic", Training(flag_levels=2))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with counts and a checksum of the pattern matches.

    A pattern's span covers the whole match, so the span of an assignment starts at the variable name.
    """
    secrets_df = find_secrets(
        _load_documents(spark, data_dir), secret_scanner(whole_matches=True)
    )
    pattern_spans = F.filter("secrets", lambda span: span["kind"] != RANDOM_KIND)
    count_exprs = {
        kind: f"bigint(size(filter(secrets, span -> span.kind = '{kind}')))"
        for kind in (*RULES, RANDOM_KIND)
    }
    return secrets_df.select(
        "doc_id",
        *(F.expr(count_exprs[kind]).alias(f"n_{kind}") for kind in RULES),
        F.sha2(_format_spans(pattern_spans), 256).alias("base_sha256"),
        _format_spans(F.col("secrets")).alias("spans"),
        F.expr(count_exprs[RANDOM_KIND]).alias("n_random"),
    )


def packed_token_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the corpus as bit-packed token files, and read back each document's offset, length and checksum."""
    output_path = resolve_output_folder(spark, out_dir)
    vocabulary = Vocabulary(tokenizer_file("word_bpe_49k.json"), end_id=1)
    write_token_files(read_table(spark, data_dir, "documents"), vocabulary, output_path)
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the first document in its near-duplicate group."""
    groups_df = near_duplicate_groups(_load_documents(spark, data_dir), SIMHASH)
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using models trained without the `held_out` quarter of the documents."""
    docs = _load_documents(spark, data_dir, "lang").withColumn(
        "held_out", F.expr("crc32(string(doc_id)) % 4 <=> 2")
    )
    predictions_df = identify_languages(
        docs, fit_language_models(docs.filter("NOT held_out"))
    )
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes cutoffs that retain 95% of good documents per language."""
    evaluated_df = evaluate_quality(
        _load_documents(spark, data_dir, "lang"), read_table(spark, data_dir, "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated_df.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "failed_rules",
        "stratum",
        "risk_bound",
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity from 0 to 2, its grade, and whether it is toxic."""
    return score_toxicity(
        _load_documents(spark, data_dir), severity_model(spark, data_dir)
    ).drop("text")


def sharded_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the documents to 64 balanced shards, and return them with their `shard`."""
    return write_shards(
        assign_shards(read_table(spark, data_dir, "documents"), NUM_SHARDS),
        resolve_output_folder(spark, out_dir),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document, with source weights cycling 5, 2, 1 and at most three epochs."""
    return mix_report(read_table(spark, data_dir, "documents"), MIXTURE)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences, and return each chunk's position and token id checksum."""
    chunks_df = chunk_documents(_load_documents(spark, data_dir), sequence_vocabulary())
    return pack_chunks(chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid embedding's whitened coordinates on the top principal components of the distinct embeddings.

    `deviation` is the exact squared distance from their mean, multiplied by `n` squared, or null on 64-bit overflow.
    """
    embeddings_df = _load_embeddings(spark, data_dir, WHITENING_GRID)
    distinct_vectors = Vectors.of(
        embeddings_df.select("vector").distinct(), F.col("vector")
    )
    model = fit_whitening(distinct_vectors, WHITENED_COMPONENTS)
    deviation = _exact_deviation(F.col("vector"), distinct_vectors)
    coordinates = whitened(F.col("vector"), model)
    projected_df = embeddings_df.select(
        "vec_id", deviation.alias("deviation"), coordinates.alias("coordinates")
    )
    return (
        projected_df.select("vec_id", "deviation", F.posexplode_outer("coordinates"))
        .filter("pos IS NOT NULL")
        .select(
            "vec_id",
            (F.col("pos") + 1).alias("component"),
            F.lit(distinct_vectors.size).cast("bigint").alias("n"),
            "deviation",
            F.col("col").alias("whitened"),
            F.get(
                collection_literal(model.explained.tolist(), "array<double>"),
                F.col("pos"),
            ).alias("explained"),
            F.lit(identity_error(distinct_vectors, model)).alias("identity_error"),
        )
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid embedding's four-byte code, squared error, total error for its label, and the codebook checksum."""
    embeddings_df = _load_embeddings(spark, data_dir, CODE_GRID, "label")
    codebooks = fit_codebooks(embeddings_df, F.col("vector"), order=F.col("vec_id"))
    # Wrap the label in a struct to make the join null-safe.
    encoded_df = embeddings_df.select(
        "vec_id",
        F.struct("label").alias("label"),
        encode_vector(F.col("vector"), codebooks).alias("found"),
    )
    encoded_df = pin(encoded_df.select("vec_id", "label", "found.*"))
    label_stats_df = encoded_df.groupBy("label").agg(
        F.try_sum("error").alias("label_error"), F.count("*").alias("uses")
    )
    checksum = hashlib.sha256(
        ",".join(map(str, codebooks.entries.ravel())).encode()
    ).hexdigest()
    return join_with_key_counts(
        encoded_df,
        checkpoint_and_count(label_stats_df),
        ["label"],
        "uses",
        F.col("vec_id"),
    ).select(
        "vec_id",
        F.expr("lower(hex(code)) AS code"),
        "error",
        "label_error",
        F.lit(checksum).alias("codebooks_sha256"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, with the count and positions of basic phrase matches.

    Labels from basic phrase matches are always included in `labels`.
    """
    scanned_df = scan_licenses(_load_documents(spark, data_dir))
    return scanned_df.withColumn(
        "base",
        F.filter(
            "detections", lambda detection: detection["rule"] < len(BASIC_PHRASE_RULES)
        ),
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(base.label, licenses)), ',') AS labels",
        "score",
    )


def _load_embeddings(
    spark: SparkSession, data_dir: str, steps_per_unit: int, *extra_columns: str
) -> DataFrame:
    valid_df = read_table(spark, data_dir, "embeddings").filter(
        is_valid_vector(F.col("embedding"))
    )
    return valid_df.select(
        "vec_id",
        quantize(F.col("embedding"), steps_per_unit).alias("vector"),
        *extra_columns,
    )


def _exact_deviation(vector: Column, population: Vectors) -> Column:
    if population.size * population.largest >= 2.0**63:
        return F.lit(None).cast("bigint")
    sums = population.sum(
        lambda matrix: matrix.sum(axis=0, dtype=np.int64),
        np.zeros(population.width, np.int64),
    )
    sums_col = collection_literal(sums.tolist(), "array<bigint>")
    diffs = F.zip_with(
        vector,
        sums_col,
        lambda x, s: F.try_subtract(
            F.try_multiply(F.zeroifnull(x), F.lit(population.size)), s
        ),
    )
    return F.aggregate(
        diffs,
        F.lit(0).cast("bigint"),
        lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff)),
    )


def _load_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return repartition_to_cores(
        read_table(spark, data_dir, "documents").select(
            "doc_id", "text", *extra_columns
        )
    )


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )

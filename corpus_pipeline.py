"""Turn raw documents into packed training sequences in five stages, each written to Parquet and read back.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory. All but the last preserve
the input schema. Null text is treated as empty, rows with null or duplicate IDs get no special handling,
and empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wherewhen.llm.mixing import mix_documents
from wherewhen.llm.packing import pack_documents
from wherewhen.llm.queries import (
    MIXTURE,
    SIMHASH,
    secret_scanner,
    sequence_vocabulary,
    severity_model,
)
from wherewhen.llm.secret_scan import redact_secrets
from wherewhen.llm.simhash import drop_near_duplicates
from wherewhen.llm.toxicity import drop_toxic
from wherewhen.queries.inputs import resolve_output_folder
from wherewhen.runtime import build_session
from wherewhen.sources.files import (
    compute_fingerprint,
    list_names,
    read_json,
    write_json,
)
from wherewhen.sources.tables import read_table, get_table_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labelled documents in `sf_dir`.

    Text of any length is scored by its most toxic window. Documents exactly at the threshold are kept.
    """
    return drop_toxic(docs, severity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the first document in each group. Texts with no words form one group.

    Long texts are not truncated. If several rows have the same ID and text, only one is kept.
    """
    return drop_near_duplicates(docs, SIMHASH)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with `[SECRET]` without dropping any documents.

    Long texts are scanned in full. Secrets that overlap or start at the same offset are merged into one mask.
    """
    return redact_secrets(docs, secret_scanner())


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target share of words. A document appears up to three times, with the same ID.

    Documents are never truncated. Duplicate rows get the same random draw, so they are sampled identically.
    """
    return mix_documents(docs, MIXTURE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token `ids` of each document chunk, with its `sequence_id` and `offset` in that sequence.

    Long texts are split into as many chunks as needed. Chunks of equal length are ordered by hash.
    """
    return pack_documents(docs, sequence_vocabulary())


INPUTS = ("documents", "labels")
INPUTS_FILE = "inputs.json"

STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None, resume: bool = False
) -> DataFrame:
    """Run the stages on `documents`, writing each to a subdirectory of `out_dir` or of a new shared-storage path.

    With `resume`, skip the stages completed by a previous run. Output is never overwritten: the run fails fast
    if a pending stage's directory is not empty, or if the completed stages were built from different input data.
    """
    output_root = resolve_output_folder(spark, out_dir)
    paths = [f"{output_root}/{name}" for name, _ in STAGES]
    listings = [list_names(spark, path) for path in paths]
    num_completed = (
        [*("_SUCCESS" in names for names in listings), False].index(False)
        if resume
        else 0
    )
    if non_empty_paths := [
        path
        for path, names in zip(paths[num_completed:], listings[num_completed:])
        if names
    ]:
        raise FileExistsError(
            f"Will not write over the files in {', '.join(non_empty_paths)}"
        )
    fingerprints = {
        name: compute_fingerprint(spark, get_table_path(sf_dir, name))
        for name in INPUTS
    }
    if not num_completed:
        write_json(spark, f"{output_root}/{INPUTS_FILE}", fingerprints)
    elif read_json(spark, f"{output_root}/{INPUTS_FILE}") != fingerprints:
        raise FileExistsError(
            f"Will not resume: the stages in {output_root} were made from other data"
        )

    docs = (
        spark.read.parquet(paths[num_completed - 1])
        if num_completed
        else read_table(spark, sf_dir, "documents")
    )
    for (_, stage), path in zip(STAGES[num_completed:], paths[num_completed:]):
        result = stage(spark, docs, sf_dir)
        # Unlike the default save mode, append tolerates the empty directory left by a failed write.
        result.write.mode("append").parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="the folder of the tables `documents` and `labels`"
    )
    parser.add_argument("out", help="the folder that gets a subfolder for each stage")
    parser.add_argument(
        "--resume",
        action="store_true",
        help="go on after the stages that an earlier run finished",
    )
    args = parser.parse_args(argv)
    spark = build_session()
    try:
        run(spark, args.data, args.out, args.resume)
    except FileExistsError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    for name, _ in STAGES:
        print(f"{name}: {spark.read.parquet(f'{args.out}/{name}').count():,} rows")


if __name__ == "__main__":
    main()

"""Near-duplicate detection with SimHash (Charikar, 2002) and multi-index hashing (Norouzi et al., 2012).

Fingerprints that differ in at most `max_distance` bits differ in at most `max_distance // segments`
bits in at least one segment. Each segment therefore has a hash table, which every fingerprint probes with
the small Hamming ball around its own segment. Candidates are verified on all 64 bits, and no pair is missed.

Identical fingerprints are deduplicated before the search, skewed buckets are split into blocks, and each
task reduces the edges it finds to a spanning forest before they are shuffled.
"""

from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wherewhen.clustering.components import connected_components
from wherewhen.functions.basics import collection_literal
from wherewhen.llm.texts import apply_text_udf
from wherewhen.operators.joins import join_salted
from wherewhen.runtime import (
    Counted,
    pin,
    checkpoint_and_count,
    make_unique_column_name,
)

FINGERPRINT_BITS = 64

# Maximum number of shingles per bit-counting batch, and maximum number of edges held by a task.
SHINGLE_BATCH_SIZE = 1 << 16
EDGES_PER_TASK = 500_000


@dataclass(frozen=True)
class SimHash:
    """SimHash settings. Two 32-bit segments keep buckets at about one entry for up to billions of fingerprints.

    `block_size` is the approximate maximum number of fingerprints per block of a bucket. It does not affect the result.
    """

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    segments: int = 2
    block_size: int = 256

    def __post_init__(self):
        if (
            self.segments not in (2, 4, 8)
            or min(self.shingle_words, self.block_size) < 1
            or self.max_distance < 0
        ):
            raise ValueError(
                "Needs 2, 4 or 8 segments, a positive shingle and block size, and a distance from 0"
            )


def fingerprint(text: Column, settings: SimHash = SimHash()) -> Column:
    """Compute a text's SimHash as a signed 64-bit integer. A bit is set if over half of the shingles' XXH64 hashes set it.

    ASCII letters are lowercased. A text shorter than a shingle is treated as one shingle, and a text with no words gives 0.
    """

    def compute_simhash(content: bytes) -> bytes:
        words = content.lower().split()
        shingles = zip(
            *(
                islice(words, offset, None)
                for offset in range(min(settings.shingle_words, len(words)))
            )
        )
        hashes = map(
            xxhash.xxh64_digest, map(b" ".join, shingles), repeat(settings.seed)
        )
        bit_votes = np.zeros(FINGERPRINT_BITS, np.int64)
        while digests := b"".join(islice(hashes, SHINGLE_BATCH_SIZE)):
            bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(
                -1, FINGERPRINT_BITS
            )
            bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
        return np.packbits(bit_votes > 0).tobytes()

    def compute_fingerprints(texts: pa.StringArray) -> pa.Array:
        packed = b"".join(map(compute_simhash, texts.cast(pa.binary()).to_pylist()))
        return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))

    return apply_text_udf(compute_fingerprints, "bigint", text)


def near_duplicate_groups(docs: DataFrame, settings: SimHash = SimHash()) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Null texts and texts without words have fingerprint 0 and are matched like any other. Duplicate rows are
    preserved. A row with a null id still joins its group, and a group with only null ids has a null `component_id`.
    Long texts use all their shingles, and tied bits are 0. Other columns are not read. Empty input gives empty output.
    """
    hashed = checkpoint_and_count(
        docs.select("doc_id", fingerprint(F.col("text"), settings).alias("fingerprint"))
    )
    return with_group_representative(hashed, "doc_id", settings).selectExpr(
        "doc_id", "fingerprint", "first AS component_id"
    )


def drop_near_duplicates(docs: DataFrame, settings: SimHash = SimHash()) -> DataFrame:
    """Keep exactly one row per group, with all its columns: the row with the smallest id, nulls last.

    Ties on id are broken by a hash of the text. Texts are shuffled only if the list of rows to drop is
    too large to broadcast. Edge cases are grouped as described in `near_duplicate_groups`.
    """
    key_col = make_unique_column_name(docs, "identity")
    key_expr = F.expr(
        "struct(doc_id IS NULL AS no_id, coalesce(bigint(doc_id), 0) AS id, xxhash64(text) AS text)"
    )
    hashed = checkpoint_and_count(
        docs.select(
            key_expr.alias(key_col),
            fingerprint(F.col("text"), settings).alias("fingerprint"),
        )
    )
    grouped = with_group_representative(hashed, key_col, settings).groupBy(
        key_col, (F.col(key_col) == F.col("first")).alias("stays")
    )
    duplicate_keys = checkpoint_and_count(
        grouped.count().filter("count > 1 OR NOT stays").drop("count")
    )
    keyed_df = docs.withColumn(key_col, key_expr)
    deduped_df = keyed_df.join(duplicate_keys.lookup(key_col), key_col, "left_anti")
    tied_keys = checkpoint_and_count(duplicate_keys.rows.filter("stays"))
    if tied_keys.size:
        deduped_df = deduped_df.unionByName(
            keyed_df.join(
                tied_keys.lookup(key_col), key_col, "left_semi"
            ).dropDuplicates([key_col])
        )
    return deduped_df.drop(key_col)


def with_group_representative(
    hashed: Counted, id_col: str, settings: SimHash = SimHash()
) -> DataFrame:
    """Add `first`, the minimum `id_col` in each row's connected component. The input needs a `fingerprint` column."""
    distinct_df = pin(
        hashed.rows.groupBy("fingerprint").agg(
            F.min(id_col).alias("first"), F.count("*").alias("copies")
        )
    )
    components = connected_components(
        find_hamming_pairs(distinct_df.select("fingerprint"), settings), EDGES_PER_TASK
    )
    members = distinct_df.join(
        components.rows.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    members = checkpoint_and_count(
        members.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    groups_df = members.rows.groupBy("root").agg(
        F.min("first").alias("first"), F.count("*").alias("members")
    )
    labeled_df = join_salted(
        members.rows.drop("first"),
        groups_df,
        ["root"],
        "members",
        members.size,
        F.col("fingerprint"),
    )
    labeled_df = pin(labeled_df.select("fingerprint", "first", "copies"))
    return join_salted(
        hashed.rows, labeled_df, ["fingerprint"], "copies", hashed.size, F.col(id_col)
    ).drop("copies")


def find_hamming_pairs(
    fingerprints_df: DataFrame, settings: SimHash = SimHash()
) -> DataFrame:
    """Return the pairs of distinct `fingerprint` values within `max_distance`, once per matching segment.

    Only the larger of two segment values probes for the smaller, which halves the number of probes.
    """
    segment_bits = FINGERPRINT_BITS // settings.segments
    distances = range(settings.max_distance // settings.segments + 1)
    flip_masks = [
        sum(1 << bit for bit in bits)
        for distance in distances
        for bits in combinations(range(segment_bits), distance)
    ]
    bucket_keys = [
        F.shiftrightunsigned("fingerprint", segment_bits * segment).bitwiseAND(
            (1 << segment_bits) - 1
        )
        + (segment << segment_bits)
        for segment in range(settings.segments)
    ]
    entries_df = fingerprints_df.select(
        "fingerprint", F.explode(F.array(*bucket_keys)).alias("key")
    )

    skewed_keys = checkpoint_and_count(
        entries_df.groupBy("key").count().filter(F.col("count") > settings.block_size)
    )
    block_id = F.expr(
        f"pmod(xxhash64(fingerprint), coalesce(count, 0) div {settings.block_size} + 1)"
    )
    buckets = entries_df.join(skewed_keys.lookup(), "key", "left").groupBy(
        "key", block_id
    )
    buckets = buckets.agg(F.collect_list("fingerprint").alias("bucket"))

    probes_df = entries_df.withColumn(
        "flip", F.explode(collection_literal(flip_masks, "array<bigint>"))
    ).filter("(key ^ flip) <= key")
    probes_df = probes_df.selectExpr(
        "key ^ flip AS key", "fingerprint", "flip != 0 AS flipped"
    )
    is_match = f"(flipped OR other < fingerprint) AND bit_count(other ^ fingerprint) <= {settings.max_distance}"
    return probes_df.join(buckets, "key").selectExpr(
        "fingerprint", f"explode(filter(bucket, other -> {is_match})) AS other"
    )

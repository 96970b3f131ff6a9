"""Balanced, stable shard assignment using Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table, and shards claim their
next free slot in round-robin order. Slot counts are therefore balanced to within one round, and adding or
removing a shard moves few rows between the others. Assigning a row takes one hash and one lookup.
"""

import hashlib
import math
from collections.abc import Iterator, Mapping
from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wherewhen.functions.basics import collection_literal
from wherewhen.runtime import make_unique_column_name

TABLE_SIZE = 65_537

# The lookup table is broadcast, so its size is capped. This allows 100 slots each for 20,000 shards.
MAX_TABLE_SIZE = 2_000_003


def build_lookup_table(
    shards: int | Mapping[int, int], size: int = TABLE_SIZE
) -> list[int]:
    """Return the shard id of each slot. `shards` is a shard count or a map of shard id to weight (slots per round)."""
    weights = dict.fromkeys(range(shards), 1) if isinstance(shards, int) else shards
    if not 2 <= size <= MAX_TABLE_SIZE or any(
        size % factor == 0 for factor in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(f"The table size must be a prime up to {MAX_TABLE_SIZE:,}")
    if min(weights.values(), default=0) < 1 or sum(weights.values()) > size:
        raise ValueError(
            "There must be a shard, every shard needs a turn, and every turn a slot"
        )
    permutations = {shard: _slot_permutation(shard, size) for shard in weights}
    lookup_table: list[int | None] = [None] * size
    for shard in islice(
        cycle(shard for shard in sorted(weights) for _ in range(weights[shard])), size
    ):
        lookup_table[
            next(slot for slot in permutations[shard] if lookup_table[slot] is None)
        ] = shard
    return lookup_table


def assign_shards(
    df: DataFrame,
    shards: int | Mapping[int, int],
    key: str = "doc_id",
    size: int = TABLE_SIZE,
) -> DataFrame:
    """Add a `shard` column derived from `key`, without a shuffle. An existing `shard` column is replaced.

    Rows with equal keys go to the same shard, as do all rows with a null key. Other columns do not
    affect the assignment. Duplicate rows are preserved, and empty input gives empty output.
    """
    slot_col = make_unique_column_name(df, "slot")
    owner_col = make_unique_column_name(df, "owner")
    slots = F.posexplode(
        collection_literal(build_lookup_table(shards, size), "array<int>")
    ).alias(slot_col, owner_col)
    lookup_df = F.broadcast(df.sparkSession.range(0, 1, 1, 1).select(slots))
    joined_df = df.join(
        lookup_df,
        F.pmod(F.xxhash64(key), F.lit(size)).cast("int") == F.col(slot_col),
        "left",
    )
    return joined_df.withColumn("shard", F.col(owner_col)).drop(slot_col, owner_col)


def write_shards(sharded_df: DataFrame, output_dir: str) -> DataFrame:
    """Write Parquet partitioned by `shard` to a new `output_dir` and return the written data.

    The rebalance hint gives each small shard a single file and splits large shards across several tasks.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(output_dir)


def _slot_permutation(shard: int, size: int) -> Iterator[int]:
    """Permute the slots using an offset and step derived from the shard id. With a prime size, any step visits all slots."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8]) % size
    step = int.from_bytes(digest[8:16]) % (size - 1) + 1
    return ((offset + i * step) % size for i in range(size))

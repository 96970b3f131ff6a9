"""Range partitioning by `doc_id`, with bounds computed from the ids alone. Spark's sampling would read all texts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wherewhen.functions.basics import collection_literal, sql_double
from wherewhen.runtime import get_shuffle_partitions

MIN_ROWS_PER_RANGE = 1_000


def doc_id_or_min() -> Column:
    """Return `doc_id`, replacing null with the minimum bigint."""
    return F.coalesce("doc_id", F.lit(-(1 << 63)))


def search_sorted(value: Column, bounds: Sequence[int], or_at: bool = False) -> Column:
    """Count the ascending `bounds` less than `value` (or equal to it, if `or_at`), using binary search."""
    bounds_array = collection_literal(bounds, "array<bigint>")

    def advance(position: Column, step: Column) -> Column:
        bound = F.get(bounds_array, position + step - 1)
        return F.when(
            bound <= value if or_at else bound < value, position + step
        ).otherwise(position)

    steps = [1 << power for power in reversed(range(len(bounds).bit_length()))]
    return F.aggregate(collection_literal(steps, "array<int>"), F.lit(0), advance)


def hash_range_bucket(hash_value: Column, num_buckets: Column) -> Column:
    """Map a 64-bit hash to one of `num_buckets` equal-width buckets, preserving order."""
    return F.shiftright((F.shiftright(hash_value, 32) + (1 << 31)) * num_buckets, 32)


def range_partition_by_id(docs: DataFrame) -> DataFrame:
    """Sort into balanced range partitions by id, then by a hash of `text`. A skewed id spans several partitions."""
    key = doc_id_or_min()
    text_hash = F.xxhash64("text")
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    fractions = F.expr(
        f"array({', '.join(sql_double(i / num_partitions) for i in range(num_partitions))})"
    )
    row_count, quantiles = docs.agg(
        F.count("*"), F.percentile_approx(key, fractions, 100 * num_partitions)
    ).first()
    step = -(-num_partitions // (row_count // MIN_ROWS_PER_RANGE + 1))
    bounds = (quantiles or [])[step::step]
    first_partition = search_sorted(key, bounds)
    last_partition = search_sorted(key, bounds, or_at=True)
    partition_id = (
        first_partition
        + hash_range_bucket(text_hash, last_partition - first_partition + 1)
    ).cast("int")
    return docs.repartitionById(len(bounds) + 1, partition_id).sortWithinPartitions(
        key, text_hash
    )

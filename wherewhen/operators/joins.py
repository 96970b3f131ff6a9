"""Broadcast and salted joins for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wherewhen.runtime import (
    Counted,
    pin,
    get_shuffle_partitions,
    make_unique_column_name,
)

# Hot keys are salted into buckets of at most 1 / SALTS_PER_PARTITION of an average shuffle partition.
SALTS_PER_PARTITION = 4


def join_lookup(
    df: DataFrame,
    lookup: Counted,
    keys: Sequence[str],
    salt_by: Column,
    how: str = "inner",
) -> DataFrame:
    """Join a lookup table with one row per key. Broadcast it if small; otherwise count rows per key and salt the join."""
    if lookup.is_small():
        return df.join(F.broadcast(lookup.rows), list(keys), how)
    count_column = make_unique_column_name(
        df, make_unique_column_name(lookup.rows, "uses")
    )
    key_counts_df = pin(
        df.groupBy(*keys)
        .agg(F.count("*").alias(count_column))
        .join(lookup.rows, list(keys), how)
    )
    return join_salted(
        df,
        key_counts_df,
        keys,
        count_column,
        key_counts_df.agg(F.sum(count_column)).first()[0] or 0,
        salt_by,
        how,
    ).drop(count_column)


def join_with_key_counts(
    df: DataFrame,
    lookup: Counted,
    keys: Sequence[str],
    count_column: str,
    salt_by: Column,
    how: str = "inner",
) -> DataFrame:
    """Broadcast join `lookup` if it is small; otherwise use `join_salted` with the key counts in `count_column`."""
    if lookup.is_small():
        return df.join(F.broadcast(lookup.rows), list(keys), how)
    total_rows = (
        lookup.rows.select(*keys, count_column)
        .distinct()
        .agg(F.sum(count_column))
        .first()[0]
    )
    return join_salted(
        df, lookup.rows, keys, count_column, total_rows or 0, salt_by, how
    )


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    count_column: str,
    total_rows: int,
    salt_by: Column,
    how: str = "inner",
) -> DataFrame:
    """Join a `lookup_df` of any size, salting hot keys. Its `count_column` holds each key's row count in `df`.

    Rows with a hot key are bucketed by a hash of `salt_by`, and the matching lookup rows are replicated to
    every bucket. Only the hot keys are broadcast, and there are at most four per shuffle partition.
    """
    bucket_size = (
        total_rows // (SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession))
        + 1
    )
    salt_column = make_unique_column_name(
        df, make_unique_column_name(lookup_df, "salt")
    )
    num_buckets = F.greatest(F.ceil(F.col(count_column) / bucket_size), F.lit(1))
    hot_keys_df = F.broadcast(
        lookup_df.filter(F.col(count_column) > bucket_size)
        .select(*keys, num_buckets.alias(salt_column))
        .distinct()
    )
    salted_df = df.join(hot_keys_df, list(keys), "left")
    salted_df = salted_df.withColumn(
        salt_column, F.pmod(F.xxhash64(salt_by), F.coalesce(salt_column, F.lit(1)))
    )
    replicated_df = lookup_df.withColumn(
        salt_column, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [*keys, salt_column], how).drop(salt_column)

"""Deterministic, exact-size sampling and train/test splits.

Rows are selected by a hash of their id and the seed, so the result does not depend on storage
layout, partitioning or task retries. The hash is one-to-one on 64-bit ids, so there are no ties.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wherewhen.functions.basics import lookup_value
from wherewhen.operators.classes import MAX_CLASSES, count_by_class
from wherewhen.operators.ordering import POSITION, number_rows
from wherewhen.runtime import (
    Counted,
    collect_bounded,
    create_local_dataframe,
    pin,
    require_columns,
)
from wherewhen.settings import SEED

# Approximate upper bound on the rows per class that a single task ranks during a split.
MAX_RANKED_ROWS = 100_000

QUOTA_SCHEMA = "category string, n_train bigint, n_test bigint"


def exact_sample(rows: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Sample exactly `size` rows uniformly without replacement, or return all rows if there are fewer.

    Selects the rows with the lowest hashes. A log2 histogram of the hashes first gives a cutoff that keeps
    at most about twice `size` rows, so no task receives `size` rows from every partition.
    """
    hash_sql = f"shiftrightunsigned({_sampling_hash(seed)}, 1)"
    bucket_sql = f"int(log2({hash_sql} + 1.0D))"
    cumulative_count, cutoff = 0, 0
    for cutoff, count in sorted(rows.groupBy(F.expr(bucket_sql)).count().collect()):
        cumulative_count += count
        if cumulative_count >= size:
            break
    return (
        rows.filter(f"{bucket_sql} <= {cutoff}")
        .orderBy(F.expr(hash_sql), "row_id")
        .limit(size)
    )


@dataclass(frozen=True)
class TrainTestSplit:
    """Rows flagged with `is_test`, per-class quotas (`QUOTA_SCHEMA`), and the train and test row counts.

    `quotas` supports any number of classes. `train_sizes` and `test_sizes` are collected to the driver
    for model training, are in label order, and fail if there are more than `MAX_CLASSES` classes.
    """

    rows: DataFrame
    quotas: Counted
    n_train: int
    n_test: int

    @property
    def classes(self) -> list[str]:
        return list(self.train_sizes)

    @cached_property
    def train_sizes(self) -> dict[str, int]:
        return dict(
            sorted(
                collect_bounded(self.quotas.rows.drop("n_test"), MAX_CLASSES, "classes")
            )
        )

    @cached_property
    def test_sizes(self) -> dict[str, int]:
        return dict(
            sorted(
                collect_bounded(
                    self.quotas.rows.drop("n_train"), MAX_CLASSES, "classes"
                )
            )
        )

    @property
    def train(self) -> DataFrame:
        return self.rows.filter("NOT is_test")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter("is_test")


def stratified_split(
    rows: DataFrame,
    test_share: float = 0.25,
    seed: int = SEED,
    ranked_rows: int = MAX_RANKED_ROWS,
) -> TrainTestSplit:
    """Hold out exactly `test_share` of the rows, rounded up, stratified by class.

    Each class's test rows are those with the lowest hashes. Only the per-class hash cutoff is computed,
    so the full rows are neither shuffled nor sorted. Rows with a null category are dropped.
    """
    require_columns(rows, ["row_id", "category"])
    labelled_df = rows.filter("category IS NOT NULL")
    row_hash = F.expr(_sampling_hash(seed))
    quotas, total, max_class_size = _compute_quotas(
        count_by_class(labelled_df), test_share
    )
    n_test = compute_test_size(total, test_share)
    prefix_bits = math.ceil(math.log2(max(1, max_class_size / ranked_rows)))
    cutoffs_df = _test_hash_cutoffs(
        labelled_df.select("category", row_hash.alias("lot")), quotas, prefix_bits
    )
    if quotas.size <= MAX_CLASSES:
        with_cutoff_df = labelled_df.withColumn(
            "_last",
            lookup_value(F.col("category"), dict(cutoffs_df.collect()), "bigint"),
        )
    else:
        with_cutoff_df = labelled_df.join(
            quotas.with_rows(pin(cutoffs_df)).lookup("category", "lot AS _last"),
            "category",
            "left",
        )
    flagged_df = with_cutoff_df.withColumn(
        "is_test", F.coalesce(row_hash <= F.col("_last"), F.lit(False))
    )
    return TrainTestSplit(
        flagged_df.select(*dict.fromkeys([*rows.columns, "is_test"])),
        quotas,
        total - n_test,
        n_test,
    )


def compute_test_size(size: int, test_share: float) -> int:
    """Return the number of test rows: `size * test_share`, rounded up."""
    if not 0 < test_share < 1:
        raise ValueError("The test share must lie between 0 and 1")
    return math.ceil(Fraction(str(test_share)) * size)


def apportion(class_sizes: Mapping[str, int], n_samples: int) -> dict[str, int]:
    """Allocate `n_samples` by the largest remainder method. Ties are broken by class name in code-point order."""
    total = sum(class_sizes.values())
    quotas = {name: n_samples * size // total for name, size in class_sizes.items()}
    by_remainder = sorted(
        class_sizes, key=lambda name: (-(n_samples * class_sizes[name] % total), name)
    )
    for name in by_remainder[: n_samples - sum(quotas.values())]:
        quotas[name] += 1
    return quotas


def balanced_weights(class_sizes: Mapping[str, int]) -> dict[str, float]:
    """Return the per-row weight of each non-empty class, so classes count equally and the total is unchanged."""
    nonempty_sizes = {name: size for name, size in class_sizes.items() if size}
    return {
        name: sum(nonempty_sizes.values()) / (len(nonempty_sizes) * size)
        for name, size in nonempty_sizes.items()
    }


def class_weights(split: TrainTestSplit) -> Counted:
    """Return the split's quotas with a balanced `weight` per class, null for classes with no training rows."""
    n_train_classes = split.quotas.rows.filter("n_train > 0").count()
    weight = F.try_divide(
        F.lit(split.n_train), F.col("n_train") * float(n_train_classes)
    )
    return split.quotas.with_rows(split.quotas.rows.withColumn("weight", weight))


def weighted_training_rows(split: TrainTestSplit) -> DataFrame:
    """Return the training rows with their balanced class `weight`."""
    weighted_df = split.train.join(
        class_weights(split).lookup("category", "weight"), "category"
    )
    return weighted_df.select(*split.rows.columns, "weight")


def _sampling_hash(seed: int) -> str:
    return f"xxhash64({int(seed)}L, bigint(row_id))"


def _compute_quotas(sizes_df: DataFrame, test_share: float) -> tuple[Counted, int, int]:
    """Return the quotas, total row count and largest class size. Runs in Spark if there are too many classes to collect."""
    class_sizes = dict(sizes_df.limit(MAX_CLASSES + 1).collect())
    if len(class_sizes) <= MAX_CLASSES:
        total = sum(class_sizes.values())
        records = [
            (name, class_sizes[name] - n, n)
            for name, n in apportion(
                class_sizes, compute_test_size(total, test_share)
            ).items()
        ]
        quotas = Counted(
            create_local_dataframe(sizes_df.sparkSession, records, QUOTA_SCHEMA),
            len(class_sizes),
        )
        return quotas, total, max(class_sizes.values(), default=0)
    sizes_df = pin(sizes_df)
    total, max_class_size = sizes_df.agg(F.sum("n"), F.max("n")).first()
    n_test = compute_test_size(total, test_share)
    shares_df = sizes_df.selectExpr(
        "*",
        f"{n_test}BD * n div {total} AS whole",
        f"{n_test}BD * n % {total} AS remainder",
    )
    ranked = number_rows(shares_df, F.desc("remainder"), "category")
    quota_sql = (
        f"whole + int({POSITION} < {n_test - shares_df.agg(F.sum('whole')).first()[0]})"
    )
    quotas = ranked.rows.selectExpr(
        "category", f"n - ({quota_sql}) AS n_train", f"{quota_sql} AS n_test"
    )
    return ranked.with_rows(quotas), total, max_class_size


def _test_hash_cutoffs(
    hashes_df: DataFrame, quotas: Counted, prefix_bits: int
) -> DataFrame:
    """Return each class's `n_test`-th lowest hash. A histogram of hash prefixes limits ranking to one bucket per class."""

    def as_lookup(rows: DataFrame) -> DataFrame:
        return (
            F.broadcast(rows)
            if quotas.size <= MAX_CLASSES
            else quotas.with_rows(pin(rows)).lookup()
        )

    target_ranks_df = quotas.rows.selectExpr("category", "n_test AS place")
    join_keys = ["category"]
    if prefix_bits:
        join_keys.append("slice")
        hashes_df = hashes_df.withColumn("slice", F.shiftright("lot", 64 - prefix_bits))
        histogram_df = (
            hashes_df.groupBy(join_keys)
            .count()
            .selectExpr(
                "*",
                "sum(count) OVER (PARTITION BY category ORDER BY slice) - count AS before",
            )
        )
        target_buckets_df = histogram_df.join(
            as_lookup(target_ranks_df), "category"
        ).filter("place > before AND place <= before + count")
        target_ranks_df = target_buckets_df.selectExpr(
            *join_keys, "place - before AS place"
        )
    ranked_df = hashes_df.join(as_lookup(target_ranks_df), join_keys).selectExpr(
        "category",
        "lot",
        "row_number() OVER (PARTITION BY category ORDER BY lot) = place AS found",
    )
    return ranked_df.filter("found").drop("found")

"""Row numbers and running aggregates that avoid windows over an entire table or key."""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from wherewhen.functions.basics import collection_literal
from wherewhen.runtime import Counted, pin, compute_task_count

POSITION = "position"

# `monotonically_increasing_id` stores the row number in this many low bits, and the partition ID above them.
ROW_BITS = 33

FEWEST_TASK_ROWS = 20_000
MOST_TASK_ROWS = 1_000_000


def number_rows(df: DataFrame, *order_by: str | Column) -> Counted:
    """Materialize `df` with a 0-based global `position`. The `order_by` columns must be unique per row.

    Rows are range-sorted and numbered within each partition. Only the partition sizes are collected,
    to compute the offsets that convert local row numbers to global ones.
    """
    sorted_df = pin(
        df.orderBy(*order_by).withColumn(POSITION, F.monotonically_increasing_id())
    )
    partition_id = F.expr(f"int(shiftright({POSITION}, {ROW_BITS}))")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
    ]
    position = F.get(
        collection_literal(offsets, "array<bigint>"), partition_id
    ) + F.expr(f"{POSITION} % {1 << ROW_BITS}")
    return Counted(
        sorted_df.withColumn(POSITION, position), sum(partition_sizes.values())
    )


def assign_range_offsets(
    df: DataFrame, order_by: Sequence[str], range_lengths: Sequence[int]
) -> DataFrame:
    """Set `position` to the start offset of each row's range, without shuffling the already materialized `df`.

    A range starts at every multiple of each of `range_lengths`, so integer division by any of them gives the same
    result as for the exact position. Only the `order_by` columns are sorted, and they must be unique per row.
    """
    sort_key = F.struct(*order_by)
    keys_df = number_rows(df.select(*order_by), *order_by).rows
    is_boundary = " OR ".join(f"{POSITION} % {length} = 0" for length in range_lengths)
    boundaries = sorted(
        keys_df.filter(is_boundary).select(POSITION, F.to_json(sort_key)).collect()
    )
    offsets = collection_literal([offset for offset, _ in boundaries], "array<bigint>")
    boundary_keys = F.from_json(
        F.lit(f"[{','.join(key_json for _, key_json in boundaries)}]"),
        ArrayType(keys_df.drop(POSITION).schema),
    )

    # Binary search for the last range whose first key is <= the row's sort key.
    def advance_index(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundary_keys, index + step) <= sort_key, index + step
        ).otherwise(index)

    steps = collection_literal(
        [2**bit for bit in reversed(range(len(boundaries).bit_length()))], "array<int>"
    )
    return df.withColumn(
        POSITION, F.get(offsets, F.aggregate(steps, F.lit(0), advance_index))
    )


def partition_length(num_positions: int, num_partitions: int) -> int:
    """Return the number of positions covered by each of `num_partitions` equal-width ranges."""
    return num_positions // num_partitions + 1


def sort_by_position(
    df: DataFrame, num_positions: int, num_partitions: int, order_by: Sequence[str] = ()
) -> DataFrame:
    """Range-partition and sort rows by `position`, without sampling. Positions must be below `num_positions`.

    If `order_by` is given, `df` must be the full output of `assign_range_offsets`, with ranges split at
    `partition_length`. Each row's range offset is then replaced with its exact position.
    """
    length = partition_length(num_positions, num_partitions)
    partitioned_df = df.repartitionById(
        num_partitions, F.expr(f"int({POSITION} div {length})")
    )
    if not order_by:
        return partitioned_df.sortWithinPartitions(POSITION)
    position_sql = f"{POSITION} div {length} * {length} + monotonically_increasing_id() % {1 << ROW_BITS}"
    return partitioned_df.sortWithinPartitions(*order_by).withColumn(
        POSITION, F.expr(position_sql)
    )


def with_earlier(
    counted: Counted,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregations: Mapping[str, Callable[[str], Column]],
    task_rows: int = MOST_TASK_ROWS,
) -> DataFrame:
    """For each column in `aggregations`, add `<column>_before`: its sum, min or max over the key's preceding rows.

    Large inputs are range-partitioned into at most about `task_rows` rows each, so a key may span partitions.
    In each partition, the key is seeded with an extra row holding its aggregate over the preceding partitions.
    """

    def build_running_aggs(
        partition_columns: Sequence[str], sort_columns: Sequence[str], suffix: str
    ) -> dict[str, Column]:
        preceding_window = (
            Window.partitionBy(*partition_columns)
            .orderBy(*sort_columns)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return {
            name + suffix: agg_fn(name).over(preceding_window)
            for name, agg_fn in aggregations.items()
        }

    num_tasks = compute_task_count(
        counted.rows.sparkSession, counted.size, FEWEST_TASK_ROWS, task_rows
    )
    if num_tasks == 1:
        return counted.rows.coalesce(1).withColumns(
            build_running_aggs(keys, order_by, "_before")
        )
    partitioned_df = counted.rows.repartitionByRange(num_tasks, *keys, *order_by)
    partitioned_df = pin(
        partitioned_df.withColumns(
            {"_range": F.spark_partition_id(), "_is_own": F.lit(True)}
        )
    )
    partial_aggs_df = partitioned_df.groupBy(*keys, "_range").agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items())
    )
    seeded_df = partitioned_df.unionByName(
        partial_aggs_df.withColumns(build_running_aggs(keys, ["_range"], "")),
        allowMissingColumns=True,
    )
    running_aggs = build_running_aggs(
        [*keys, "_range"], ["_is_own", *order_by], "_before"
    )
    return (
        seeded_df.withColumns(running_aggs).filter("_is_own").drop("_range", "_is_own")
    )

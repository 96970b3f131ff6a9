"""Deduplicate points into weighted points. Rows at one address repeat a point, which can heavily skew the table."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wherewhen.runtime import (
    BROADCAST_BYTES,
    ROW_BYTES,
    pin,
    checkpoint_and_count,
    require_columns,
    get_shuffle_partitions,
    compute_task_count,
)

# Cluster label for points that belong to no cluster.
NOISE = -1

MIN_POINTS_PER_TASK = 2_000


class DistinctPoints(NamedTuple):
    """Source rows and their `size` distinct points, each with a row count (`weight`) and lowest `row_id` (`point`)."""

    rows: DataFrame
    features: list[str]
    points: DataFrame
    size: int

    @classmethod
    def of(cls, rows: DataFrame, features: Sequence[str]) -> "DistinctPoints":
        """Deduplicate and checkpoint the points of `rows`, which must have a `row_id`. `to_rows` reads `rows` again."""
        require_columns(rows, ["row_id", *features])
        deduplicated = rows.groupBy(*features).agg(
            F.expr("count(*) AS weight"), F.expr("min(row_id) AS point")
        )
        points, size, _ = checkpoint_and_count(deduplicated)
        # Adaptive query execution sizes partitions by bytes, but each of these rows is expensive to process.
        n_tasks = compute_task_count(
            rows.sparkSession, size, MIN_POINTS_PER_TASK, most=max(size, 1)
        )
        if points.rdd.getNumPartitions() < n_tasks:
            points = pin(points.repartition(n_tasks))
        return cls(rows, list(features), points, size)

    def to_rows(
        self,
        results: DataFrame,
        max_broadcast_rows: int | None = None,
        is_partial: bool = False,
    ) -> DataFrame:
        """Join per-point results back to the source rows. `results` has one row per point, keyed by the features.

        If the results are too large to broadcast, only those for the most frequent points are broadcast. This
        keeps hot keys out of the shuffle join for the remaining rows.

        With `is_partial`, only some points have a result, and rows without one are dropped. Partial results use a
        shuffle hash join as long as each partition stays within the broadcast limit, which avoids sorting all rows.
        """
        max_broadcast_rows = max_broadcast_rows or BROADCAST_BYTES // (
            ROW_BYTES + 8 * len(results.columns)
        )
        if self.size <= max_broadcast_rows:
            return self.rows.join(F.broadcast(results), self.features)
        total_weight = self.points.selectExpr("sum(weight)").collect()[0][0]
        # Fewer than `max_broadcast_rows` points can exceed this share of the rows, so they are safe to broadcast.
        hot_keys = F.broadcast(
            self.points.filter(
                F.col("weight") > total_weight / max_broadcast_rows
            ).select(self.features)
        )
        hot_rows = self.rows.join(
            F.broadcast(results.join(hot_keys, self.features, "left_semi")),
            self.features,
        )
        if is_partial and self.size <= max_broadcast_rows * get_shuffle_partitions(
            results.sparkSession
        ):
            results = results.hint("shuffle_hash")
        return hot_rows.unionByName(
            self.rows.join(hot_keys, self.features, "left_anti").join(
                results, self.features
            )
        )

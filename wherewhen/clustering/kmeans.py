"""k-means that fits many models at once, sharing each pass over the data across all ks, restarts and groups.

MLlib needs a separate series of passes for each model, and does not accept initial centres.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cached_property, partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wherewhen.clustering.kdtree import KdTree, iter_group_indices, squared_distances
from wherewhen.functions.basics import collection_literal
from wherewhen.operators.blocks import (
    as_matrix,
    from_bytes,
    downcast_counts,
    sum_by_group,
    summed,
    to_bytes,
)
from wherewhen.runtime import (
    cached,
    collect_bounded,
    collect_arrow_bounded,
    compute_task_count,
)
from wherewhen.settings import SEED

# Approximate number of points sampled per group to define its micro-clusters. The fit itself uses all points.
NUM_MICRO_CLUSTERS = 4_096
MAX_INIT_ITERATIONS = 200

# A fit has converged when no centre would move by more than this distance.
TOLERANCE = 0.025

MAX_GROUPS = 1_000
FEWEST_TASK_ROWS = 40_000
MOST_TASK_ROWS = 4_000_000


class Clustering(NamedTuple):
    """Cluster centres, with the count, mean and sum of squared errors of the points assigned to each."""

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    errors: np.ndarray

    @property
    def inertia(self) -> float:
        return float(self.errors.sum())

    @property
    def rounded_inertia(self) -> float:
        """The inertia rounded to remove the effect of summation order, so that identical clusterings compare equal."""
        return float(f"{self.inertia:.11g}")

    @property
    def drift(self) -> float:
        """The largest distance that any centre would move in the next iteration."""
        return float(np.linalg.norm(self.means - self.centres, axis=1).max())


class PointCloud:
    """Points cached for repeated passes, in groups numbered from 0.

    The cached `blocks` are matrices of coordinates with the group as the last column, which avoids per-row conversion.
    """

    def __init__(
        self, points: DataFrame, sizes: Mapping[int, int], blocks: DataFrame, seed: int
    ):
        self.points = points
        self.sizes = sizes
        self.blocks = blocks
        self.seed = seed
        self.dimensions = len(points.columns) - 2

    @classmethod
    @contextmanager
    def of(
        cls,
        rows: DataFrame,
        features: Sequence[str],
        group_expr: str = "0",
        seed: int = SEED,
    ) -> Iterator["PointCloud"]:
        """Cache `rows` as a point cloud for the duration of a `with` block. Requires a `row_id` column."""
        points = rows.selectExpr("row_id", *features, f"int({group_expr}) AS _group")
        sizes = dict(
            collect_bounded(points.groupBy("_group").count(), MAX_GROUPS, "groups")
        )
        num_tasks = compute_task_count(
            rows.sparkSession, sum(sizes.values()), FEWEST_TASK_ROWS, MOST_TASK_ROWS
        )
        values_df = points.drop("row_id")
        values_df = (
            values_df.repartition(num_tasks)
            if values_df.rdd.getNumPartitions() < num_tasks
            else values_df
        )
        with cached(
            values_df.mapInArrow(_serialize_blocks, "block binary")
        ) as blocks_df:
            yield cls(points, sizes, blocks_df, seed)

    def sum(
        self, block_fn: Callable[[np.ndarray], np.ndarray], *shape: int
    ) -> np.ndarray:
        """Apply `block_fn` to each of the `blocks` and sum the results. Skips the pass if `shape` has no elements."""
        zero = np.zeros(shape)
        return (
            summed(
                self.blocks,
                lambda batch: sum(map(block_fn, deserialize_blocks([batch]))),
                zero,
            )
            if zero.size
            else zero
        )

    def patches(self, min_leaves: int = 1) -> dict[int, KdTree]:
        """Return a k-d tree per group whose leaves are a few thousand micro-clusters, smaller in dense regions.

        Each tree has at least `min_leaves` leaves, provided that the group has that many distinct points.
        """
        for group, tree in self._patches.items():
            if len(tree.leaves) < min_leaves and self.sizes[group] > NUM_MICRO_CLUSTERS:
                distinct_df = (
                    self.points.filter(f"_group = {group}")
                    .drop("row_id", "_group")
                    .distinct()
                )
                extra_points = as_matrix(
                    distinct_df.orderBy(distinct_df.columns).limit(min_leaves).toArrow()
                )
                self._patches[group] = _build_singleton_leaf_tree(
                    np.vstack([tree.low[tree.leaves], extra_points])
                )
        return self._patches

    def has_distinct(self, count: int) -> bool:
        """Return whether any group has at least `count` distinct points."""
        return any(len(tree.leaves) >= count for tree in self.patches(count).values())

    def fit(
        self, ks: Sequence[int], starts: int = 5, tolerance: float = TOLERANCE
    ) -> dict[tuple[int, int], Clustering]:
        """Return the best of `starts` fits per (group, k). Groups with under k distinct points get fewer centres."""
        runs = [
            (group, k, [self.seed, k, start])
            for group in self.patches()
            for k in ks
            for start in range(starts)
        ]
        fitted = zip(runs, self.fit_each(runs, tolerance))
        worst_first = sorted(
            fitted, key=lambda pair: (pair[1].rounded_inertia, pair[0]), reverse=True
        )
        return {(group, k): clustering for (group, k, _), clustering in worst_first}

    def fit_each(
        self,
        runs: Sequence[tuple[int, int, Sequence[int]]],
        tolerance: float = TOLERANCE,
        max_iterations: int = 100,
    ) -> list[Clustering]:
        """Fit one model for each (group, k, initialisation seed) in `runs`.

        Each run first converges on the weighted micro-cluster means, so only a few full passes are needed.
        """
        patches = self.patches(max((k for _, k, _ in runs), default=1))
        leaf_counts = [len(tree.leaves) for tree in patches.values()]
        sums = self.sum(
            partial(_micro_cluster_sums, patches), sum(leaf_counts), 1 + self.dimensions
        )
        sums_by_group = dict(
            zip(patches, np.split(sums, list(accumulate(leaf_counts))))
        )
        centres = [
            _init_centres(sums_by_group[group], k, seed) for group, k, seed in runs
        ]
        reseed_points = {
            group: tree.low[tree.leaves] for group, tree in patches.items()
        }
        return self.refine(
            centres,
            max_iterations,
            tolerance,
            [group for group, _, _ in runs],
            reseed_points,
        )

    def refine(
        self,
        centres: Sequence[np.ndarray],
        iterations: int,
        tolerance: float = 0.0,
        model_groups: Sequence[int] | None = None,
        reseed_points: Mapping[int, np.ndarray] | None = None,
    ) -> list[Clustering]:
        """Run Lloyd's algorithm on each set of centres until no centre would move by more than `tolerance`.

        An empty cluster keeps its centre, unless `reseed_points` provides replacement candidates for its group.
        """
        model_groups = model_groups or [0] * len(centres)
        active, results = dict(enumerate(centres)), {}
        for _ in range(iterations + 1):
            if not active:
                break
            models = [(model_groups[model_id], c) for model_id, c in active.items()]
            ks = list(map(len, active.values()))
            sums = self.sum(
                partial(_cluster_sums_by_model, models), sum(ks), 2 + self.dimensions
            )
            for model_id, model_sums in zip(
                list(active), np.split(sums, np.cumsum(ks))
            ):
                results[model_id] = result = _build_clustering(
                    active.pop(model_id), model_sums
                )
                if reseed_points and not result.sizes.all():
                    active[model_id] = _reseed_empty_cluster(
                        result, reseed_points[model_groups[model_id]]
                    )
                elif result.drift > tolerance:
                    active[model_id] = result.means
        return [results[model_id] for model_id in range(len(centres))]

    @cached_property
    def _patches(self) -> dict[int, KdTree]:
        sizes = collection_literal(
            [
                self.sizes.get(group, 1)
                for group in range(max(self.sizes, default=0) + 1)
            ],
            "array<bigint>",
        )
        is_sampled = (
            F.pmod(
                F.xxhash64(F.lit(self.seed), "row_id"), F.get(sizes, F.col("_group"))
            )
            < NUM_MICRO_CLUSTERS
        )
        max_rows = 2 * NUM_MICRO_CLUSTERS * len(self.sizes)
        sample = as_matrix(
            collect_arrow_bounded(
                self.points.filter(is_sampled).drop("row_id"), max_rows, "drawn points"
            )
        )
        return {
            group: _build_singleton_leaf_tree(sample[rows, :-1])
            for group, rows in iter_group_indices(sample[:, -1].astype(int))
        }


def assign(
    rows: DataFrame,
    features: Sequence[str],
    centres: Sequence[np.ndarray],
    group_expr: str = "0",
    names: Sequence[int] | None = None,
) -> DataFrame:
    """Add `cluster`, the row's nearest centre (the first on ties), and the `distance` to that centre.

    `centres` holds one set of centres per group. Clusters are numbered from 0 unless `names` provides labels.
    The result is empty if there are no centres. This is a plain projection, so it also works on streaming DataFrames.
    """
    k = max([1, *map(len, centres)])
    num_features = len(features)
    rows = rows if any(map(len, centres)) else rows.filter("false")
    # Pad smaller sets by repeating their centres. The duplicates are never chosen because ties go to the first.
    centres_lit = collection_literal(
        [np.resize(c, k * num_features).tolist() for c in centres],
        "array<array<double>>",
    )
    sq_dists_sql = ", ".join(
        " + ".join(
            f"pow({name} - _centres[{centre * num_features + axis}], 2)"
            for axis, name in enumerate(features)
        )
        for centre in range(k)
    )
    distances_df = rows.withColumn(
        "_centres", F.get(centres_lit, F.expr(group_expr))
    ).selectExpr("*", f"array({sq_dists_sql}) AS _squares")
    nearest_idx = F.expr("int(array_position(_squares, array_min(_squares))) - 1")
    cluster = (
        nearest_idx
        if names is None
        else F.get(collection_literal(names, "array<bigint>"), nearest_idx)
    )
    return distances_df.select(
        *rows.columns,
        cluster.alias("cluster"),
        F.expr("sqrt(array_min(_squares)) AS distance"),
    )


def nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centre (the first on ties) and the squared distance to it."""
    sq_dists = squared_distances(centres, points)
    min_sq_dists = sq_dists.min(axis=0)
    reversed_idx = downcast_counts(np.arange(len(centres)))[::-1, None]
    # Unlike `argmin`, this vectorises along the long, contiguous rows.
    return (
        len(centres)
        - 1
        - ((sq_dists == min_sq_dists) * reversed_idx).max(axis=0).astype(int),
        min_sq_dists,
    )


def deserialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Deserialize record batches of `PointCloud.blocks` into matrices."""
    return (from_bytes(block.as_py()) for batch in batches for block in batch["block"])


def _serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch({"block": [to_bytes(as_matrix(batch))]})


def _build_singleton_leaf_tree(points: np.ndarray) -> KdTree:
    return KdTree(np.unique(points, axis=0), leaf_size=1)


def _micro_cluster_sums(patches: Mapping[int, KdTree], block: np.ndarray) -> np.ndarray:
    """Return the point count and coordinate sums for each group and micro-cluster."""
    sums = []
    for group, tree in patches.items():
        points = block[block[:, -1] == group, :-1]
        sums.append(
            sum_by_group(tree.leaf_of(points), (None, *points.T), len(tree.leaves))
        )
    return np.vstack(sums)


def _cluster_sums_by_model(
    models: Sequence[tuple[int, np.ndarray]], block: np.ndarray
) -> np.ndarray:
    points_by_group = {
        group: np.asfortranarray(block[block[:, -1] == group, :-1])
        for group in {group for group, _ in models}
    }
    return np.vstack(
        [_cluster_sums(points_by_group[group], centres) for group, centres in models]
    )


def _cluster_sums(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the point count, sum of squared distances and coordinate sums for each centre."""
    labels, sq_dists = nearest(points, centres)
    return sum_by_group(labels, (None, sq_dists, *points.T), len(centres))


def _build_clustering(centres: np.ndarray, sums: np.ndarray) -> Clustering:
    return Clustering(
        centres,
        sums[:, 0].astype(int),
        _means(sums[:, 0], sums[:, 2:], centres),
        sums[:, 1],
    )


def _means(sizes: np.ndarray, sums: np.ndarray, fallback: np.ndarray) -> np.ndarray:
    return np.where(sizes[:, None] > 0, sums / np.maximum(sizes[:, None], 1), fallback)


def _reseed_empty_cluster(clustering: Clustering, candidates: np.ndarray) -> np.ndarray:
    """Return the next centres, moving the first empty one to the candidate farthest from any non-empty centre."""
    centres = clustering.means.copy()
    centres[clustering.sizes.argmin()] = candidates[
        nearest(candidates, centres[clustering.sizes > 0])[1].argmax()
    ]
    return centres


def _init_centres(
    micro_cluster_sums: np.ndarray, k: int, seed: Sequence[int]
) -> np.ndarray:
    """Run greedy k-means++ (Arthur and Vassilvitskii, 2007), then Lloyd's algorithm, on weighted micro-clusters."""
    rng = np.random.default_rng(seed)
    weights = micro_cluster_sums[:, 0]
    points = np.asfortranarray(micro_cluster_sums[:, 1:] / micro_cluster_sums[:, :1])
    centres = points[rng.choice(len(points), size=1, p=weights / weights.sum())]
    costs = weights * squared_distances(centres, points)[0]
    while len(centres) < k and costs.any():
        candidates = points[rng.choice(len(points), size=4, p=costs / costs.sum())]
        candidate_costs = np.minimum(
            costs, weights * squared_distances(candidates, points)
        )
        best = candidate_costs.sum(axis=1).argmin()
        centres = np.vstack([centres, candidates[best]])
        costs = candidate_costs[best]
    for _ in range(MAX_INIT_ITERATIONS):
        sums = sum_by_group(
            nearest(points, centres)[0], micro_cluster_sums.T, len(centres)
        )
        previous = centres
        centres = _means(sums[:, 0], sums[:, 1:], centres)
        if np.array_equal(previous, centres):
            break
    return centres

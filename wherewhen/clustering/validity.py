"""Cluster validity metrics: inertia, the Davies-Bouldin and Calinski-Harabasz indices, and the silhouette score.

All sets of centres are scored in the same passes over the data, without sampling.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from wherewhen.clustering.kdtree import MAX_DISTANCES_PER_BLOCK, squared_distances
from wherewhen.clustering.kmeans import (
    Clustering,
    PointCloud,
    nearest,
    deserialize_blocks,
)
from wherewhen.operators.blocks import as_matrix


class ValidityScores(NamedTuple):
    """Metrics for one clustering. Both indices are None unless 2 <= `n_clusters` < number of points."""

    n_clusters: int
    inertia: float
    davies_bouldin: float | None
    calinski_harabasz: float | None


class SilhouetteScore(NamedTuple):
    """Mean silhouette of one clustering. The score is None with fewer than two clusters."""

    n_clusters: int
    score: float | None


def validity_scores(
    cloud: PointCloud, clusterings: Mapping[int, Clustering]
) -> dict[int, ValidityScores]:
    """Score clusterings from their precomputed statistics, plus one pass to sum the distances to cluster means."""
    models = list(clusterings.values())

    def sum_distances(block: np.ndarray) -> np.ndarray:
        points = np.asfortranarray(block[:, :-1])
        sums = []
        for model in models:
            labels, _ = nearest(points, model.centres)
            sums.append(
                np.bincount(
                    labels,
                    np.linalg.norm(points - model.means[labels], axis=1),
                    len(model.centres),
                )
            )
        return np.concatenate(sums)

    ks = [len(model.centres) for model in models]
    totals = np.split(cloud.sum(sum_distances, sum(ks)), np.cumsum(ks, dtype=int))
    return {
        name: _compute_validity(model, total)
        for (name, model), total in zip(clusterings.items(), totals)
    }


def silhouettes(
    cloud: PointCloud, centre_sets: Mapping[int, np.ndarray]
) -> dict[int, SilhouetteScore]:
    """Approximate the mean silhouette over all points for each set of centres, to within about 0.001.

    The exact value requires all pairwise distances. Instead, the points of each (patch, cluster) group
    are summarised by their count, mean and variance. Mean distances between these summaries are
    accurate to second order, and exact when the table is so small that every point has its own patch.
    """
    if not centre_sets:
        return {}
    patches = cloud.patches()[0]
    moment_cols = [
        "n",
        "square",
        *[f"sum_{axis}" for axis in range(patches.low.shape[1])],
    ]

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {
            name: np.zeros((len(moment_cols), len(patches.leaves) * len(centres)))
            for name, centres in centre_sets.items()
        }
        for block in deserialize_blocks(batches):
            points = np.asfortranarray(block[:, :-1])
            patch_ids, columns = patches.leaf_of(points), (
                None,
                np.square(points).sum(axis=1),
                *points.T,
            )
            for name, centres in centre_sets.items():
                group_ids = patch_ids * len(centres) + nearest(points, centres)[0]
                totals[name] += [
                    np.bincount(group_ids, column, totals[name].shape[1])
                    for column in columns
                ]
        for name, sums in totals.items():
            group_ids = np.flatnonzero(sums[0])
            keys = [
                np.full(len(group_ids), name),
                *np.divmod(group_ids, len(centre_sets[name])),
            ]
            yield pa.record_batch(
                [*keys, *sums[:, group_ids]],
                names=["name", "patch", "cluster", *moment_cols],
            )

    def score_clustering(key: tuple[pa.Scalar, ...], summaries: pa.Table) -> pa.Table:
        sorted_summaries = summaries.sort_by(
            [("patch", "ascending"), ("cluster", "ascending")]
        )
        matrix = as_matrix(sorted_summaries.select(["cluster", *moment_cols]))
        n_clusters, mean = _compute_silhouette(
            matrix[:, 0], matrix[:, 1], matrix[:, 2], matrix[:, 3:]
        )
        return pa.table(
            {
                "name": [key[0]],
                "n_clusters": [n_clusters],
                "score": pa.array([mean], pa.float64()),
            }
        )

    schema = "name bigint, patch bigint, cluster bigint, " + ", ".join(
        f"{name} double" for name in moment_cols
    )
    grouped = cloud.blocks.mapInArrow(accumulate_moments, schema).groupBy(
        "name", "patch", "cluster"
    )
    moments = grouped.agg(
        *[F.expr(f"sum({name}) AS {name}") for name in moment_cols]
    ).repartition(len(centre_sets), "name")
    scores = moments.groupBy("name").applyInArrow(
        score_clustering, "name bigint, n_clusters bigint, score double"
    )
    return {
        name: SilhouetteScore(*result) for name, *result in sorted(scores.collect())
    }


def best_k(scores: Mapping[int, SilhouetteScore]) -> int | None:
    """Return the k with the highest silhouette score, breaking ties by the lowest k."""
    return max(
        (k for k in sorted(scores) if scores[k].score is not None),
        key=lambda k: scores[k].score,
        default=None,
    )


def _compute_validity(
    clustering: Clustering, distance_sums: np.ndarray
) -> ValidityScores:
    centres, sizes, means, errors, distance_sums = (
        array[clustering.sizes > 0] for array in (*clustering, distance_sums)
    )
    n, k = sizes.sum(), len(sizes)
    if not 2 <= k < n:
        return ValidityScores(k, clustering.inertia, None, None)
    scatter = distance_sums / sizes
    separation = np.sqrt(squared_distances(means, means))
    davies_bouldin = (
        (np.add.outer(scatter, scatter) / np.where(separation > 0, separation, np.inf))
        .max(axis=1)
        .mean()
    )
    within_ss = errors.sum() - sizes @ np.square(means - centres).sum(axis=1)
    between_ss = sizes @ np.square(means - sizes @ means / n).sum(axis=1)
    calinski_harabasz = (
        between_ss / (k - 1) / (within_ss / (n - k)) if scatter.max() > 1e-12 else 1.0
    )
    return ValidityScores(
        k, clustering.inertia, float(davies_bouldin), float(calinski_harabasz)
    )


def _compute_silhouette(
    clusters: np.ndarray, sizes: np.ndarray, square_sums: np.ndarray, sums: np.ndarray
) -> SilhouetteScore:
    labels, label_indices = np.unique(clusters, return_inverse=True)
    if len(labels) < 2:
        return SilhouetteScore(len(labels), None)
    means = sums / sizes[:, None]
    is_member = label_indices[:, None] == np.arange(len(labels))
    # Only the variance orthogonal to the line between two summaries increases their mean distance.
    ortho_var = np.maximum(square_sums / sizes - np.square(means).sum(axis=1), 0) * (
        1 - 1 / means.shape[1]
    )
    member_counts = is_member * sizes[:, None]
    totals = []
    for rows in np.array_split(
        np.arange(len(means)), len(means) ** 2 // MAX_DISTANCES_PER_BLOCK + 1
    ):
        totals.append(
            np.sqrt(
                squared_distances(means[rows], means)
                + ortho_var
                + ortho_var[rows, None]
            )
            @ member_counts
        )
    other_counts = member_counts.sum(axis=0) - is_member
    mean_distances = np.vstack(totals) / np.maximum(other_counts, 1)
    intra_dist = mean_distances[is_member]
    inter_dist = np.where(is_member, np.inf, mean_distances).min(axis=1)
    scores = (
        (inter_dist - intra_dist)
        / np.maximum(np.maximum(intra_dist, inter_dist), 1e-300)
        * (other_counts[is_member] > 0)
    )
    return SilhouetteScore(len(labels), float(np.average(scores, weights=sizes)))

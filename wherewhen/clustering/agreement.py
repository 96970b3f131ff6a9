"""Agreement metrics for clusterings of the same points, based on contingency tables computed in one pass."""

from collections.abc import Sequence
from math import comb

import numpy as np

from wherewhen.clustering.kmeans import PointCloud, nearest


def compute_contingency_tables(
    cloud: PointCloud, centre_sets: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the contingency table for every pair of clusterings.

    Entry `[a, b, i, j]` counts the points in both cluster i of clustering a and cluster j of clustering b.
    All clusterings must have the same number of centres.
    """
    n_sets, k = len(centre_sets), len(centre_sets[0])

    def count_label_pairs(block: np.ndarray) -> np.ndarray:
        points = np.asfortranarray(block[:, :-1])
        labels = [nearest(points, centres)[0] for centres in centre_sets]
        return np.array(
            [
                np.bincount(left * k + right, minlength=k * k)
                for left in labels
                for right in labels
            ]
        )

    return (
        cloud.sum(count_label_pairs, n_sets * n_sets, k * k)
        .reshape(n_sets, n_sets, k, k)
        .astype(int)
    )


def adjusted_rand_index(contingency: np.ndarray) -> float:
    """Compute the adjusted Rand index (Hubert and Arabie, 1985) from exact pair counts.

    The index is 1 for identical clusterings and about 0 for independent ones.
    """
    joint_pairs, row_pairs, col_pairs, total_pairs = (
        sum(comb(size, 2) for size in np.ravel(contingency.sum(axis)).tolist())
        for axis in ((), 1, 0, None)
    )
    denominator = total_pairs * (row_pairs + col_pairs) - 2 * row_pairs * col_pairs
    return (
        2 * (total_pairs * joint_pairs - row_pairs * col_pairs) / denominator
        if denominator
        else 1.0
    )


def max_jaccard_overlaps(contingency: np.ndarray) -> np.ndarray:
    """Return each row cluster's highest Jaccard similarity with any column cluster (Hennig, 2007)."""
    union_sizes = (
        contingency.sum(axis=1, keepdims=True) + contingency.sum(axis=0) - contingency
    )
    return (contingency / np.maximum(union_sizes, 1)).max(axis=1)

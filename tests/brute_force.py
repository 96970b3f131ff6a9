"""Brute-force reference implementations for testing the distributed clustering algorithms and metrics."""

from itertools import groupby

import numpy as np


def euclidean_distances(points, point):
    return np.sqrt(
        sum((points[:, axis] - point[axis]) ** 2 for axis in range(points.shape[1]))
    )


def nearest_centre(points, centres):
    distances = np.column_stack(
        [euclidean_distances(points, centre) for centre in centres]
    )
    return distances.argmin(axis=1), distances.min(axis=1)


def lloyd(points, centres, iterations):
    centres = np.array(centres, dtype=float)
    for _ in range(iterations):
        labels, _ = nearest_centre(points, centres)
        for label in np.unique(labels):
            centres[label] = points[labels == label].mean(axis=0)
    return centres


def silhouette(points, labels):
    _, labels, sizes = np.unique(labels, return_inverse=True, return_counts=True)
    scores = []
    for point, label in zip(points, labels):
        distance_sums = np.bincount(labels, euclidean_distances(points, point))
        intra = distance_sums[label] / max(sizes[label] - 1, 1)
        inter = np.delete(distance_sums / sizes, label).min()
        scores.append(
            (inter - intra) / max(intra, inter)
            if sizes[label] > 1 and max(intra, inter)
            else 0
        )
    return np.mean(scores)


def davies_bouldin(points, labels):
    clusters = [points[labels == label] for label in np.unique(labels)]
    centroids = [cluster.mean(axis=0) for cluster in clusters]
    scatters = [
        euclidean_distances(cluster, centroid).mean()
        for cluster, centroid in zip(clusters, centroids)
    ]
    separations = np.array(
        [euclidean_distances(np.array(centroids), centroid) for centroid in centroids]
    )
    return (
        (
            np.add.outer(scatters, scatters)
            / np.where(separations > 0, separations, np.inf)
        )
        .max(axis=1)
        .mean()
    )


def calinski_harabasz(points, labels):
    clusters = [points[labels == label] for label in np.unique(labels)]
    within = sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)
    between = sum(
        len(cluster) * ((cluster.mean(axis=0) - points.mean(axis=0)) ** 2).sum()
        for cluster in clusters
    )
    return between / (len(clusters) - 1) / (within / (len(points) - len(clusters)))


def core_distances(points, k):
    if k > len(points):
        return np.full(len(points), np.nan)
    return np.array(
        [
            np.partition(euclidean_distances(points, point), k - 1)[k - 1]
            for point in points
        ]
    )


def dbscan(points, eps, min_samples):
    """Return core-point flags and cluster labels for points sorted by `row_id`."""
    neighbours = [
        np.flatnonzero(euclidean_distances(points, point) <= eps) for point in points
    ]
    is_core = np.array([len(indices) >= min_samples for indices in neighbours])
    labels, cluster_id = np.full(len(points), -1), 0
    for start in np.flatnonzero(is_core):
        if labels[start] < 0:
            labels[start], frontier = cluster_id, [start]
            for point in frontier:
                unvisited = neighbours[point][labels[neighbours[point]] < 0]
                labels[unvisited] = cluster_id
                frontier += unvisited[is_core[unvisited]].tolist()
            cluster_id += 1
    return is_core, labels


def mutual_reachability_mst(points, core_dists):
    """Return the mutual-reachability minimum spanning tree as (weight, source, target) edges, using Prim's method."""
    min_weight = np.full(len(points), np.inf)
    source = np.zeros(len(points), int)
    unvisited = np.ones(len(points), bool)
    current = 0
    edges = []
    for _ in range(len(points) - 1):
        unvisited[current], min_weight[current] = False, np.inf
        weights = np.maximum(
            euclidean_distances(points, points[current]),
            np.maximum(core_dists, core_dists[current]),
        )
        closer = unvisited & (weights < min_weight)
        min_weight[closer], source[closer] = weights[closer], current
        current = min_weight.argmin()
        edges.append((min_weight[current], source[current], current))
    return edges


class Component:
    """A connected component that tracks its cluster stability once it reaches the minimum cluster size."""

    def __init__(self, members, mass=0.0, chosen=(), chosen_stability=0.0):
        self.members = members
        self.mass = mass
        self.chosen = list(chosen)
        self.chosen_stability = chosen_stability

    def selection(self, lambda_birth):
        stability = self.mass - len(self.members) * lambda_birth
        if stability >= self.chosen_stability:
            return [list(self.members)], stability
        return self.chosen, self.chosen_stability


def select_clusters(size, edges, min_size):
    """Return excess-of-mass labels from a spanning tree, merging edges by ascending weight and ties in one step."""
    parent = list(range(size))
    components = {point: Component([point]) for point in range(size)}

    def find(point):
        while parent[point] != point:
            parent[point] = point = parent[parent[point]]
        return point

    for weight, tied_edges in groupby(sorted(edges), key=lambda edge: edge[0]):
        density = 1 / weight if weight else np.inf
        root_pairs = [(find(a), find(b)) for _, a, b in tied_edges]
        for a, b in root_pairs:
            parent[find(a)] = find(b)
        for root, old_roots in groupby(
            sorted({node for pair in root_pairs for node in pair}, key=find), key=find
        ):
            children = sorted(
                (components.pop(node) for node in old_roots),
                key=lambda child: -len(child.members),
            )
            large_children = [
                child for child in children if len(child.members) >= min_size
            ]
            added_points = [point for child in children[1:] for point in child.members]
            merged = children[0]
            if len(large_children) == 1:
                merged.mass += len(added_points) * density
            else:
                selections = [child.selection(density) for child in large_children]
                chosen = [cluster for clusters, _ in selections for cluster in clusters]
                mass = (len(merged.members) + len(added_points)) * density
                merged = Component(
                    merged.members,
                    mass,
                    chosen,
                    sum(stability for _, stability in selections),
                )
            merged.members += added_points
            components[root] = merged
    labels = np.full(size, -1)
    for cluster_id, members in enumerate(components[find(0)].chosen):
        labels[members] = cluster_id
    return labels


def hdbscan(points, min_size):
    if len(points) < min_size:
        return np.full(len(points), -1)
    return select_clusters(
        len(points),
        mutual_reachability_mst(points, core_distances(points, min_size)),
        min_size,
    )


def adjusted_rand_index(labels_a, labels_b):
    def count_pairs(*labelings):
        counts = np.unique(np.column_stack(labelings), axis=0, return_counts=True)[
            1
        ].astype(float)
        return (counts * (counts - 1) / 2).sum()

    expected = (
        count_pairs(labels_a)
        * count_pairs(labels_b)
        / count_pairs(np.zeros(len(labels_a)))
    )
    maximum = (count_pairs(labels_a) + count_pairs(labels_b)) / 2
    return (
        1.0
        if maximum == expected
        else (count_pairs(labels_a, labels_b) - expected) / (maximum - expected)
    )

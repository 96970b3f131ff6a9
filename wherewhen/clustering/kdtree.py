"""A k-d tree that partitions space into tiles for Spark tasks, and each tile into leaves for NumPy."""

from collections import deque
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

# Maximum number of distances held in memory at once.
MAX_DISTANCES_PER_BLOCK = 500_000

# Maximum number of (box, leaf) pairs held in memory during a tree search.
MAX_PAIRS_PER_BLOCK = 500_000

# Number of (query, leaf) pairs per batch, chosen so that their distances fit in the CPU cache.
BRUTE_FORCE_PAIRS = 256

# Up to this mean weight, repeating each point and using `np.partition` is faster than a weighted sort.
MAX_EXPANDED_COPIES = 4


class KdTree:
    """Splits points at the median of their widest axis until no leaf exceeds `leaf_size`. Points must be distinct."""

    def __init__(self, points: np.ndarray, leaf_size: int):
        queue = deque([np.ascontiguousarray(points.T)])
        nodes = []
        while queue:
            coords = queue.popleft()
            low = coords.min(axis=1)
            high = coords.max(axis=1)
            size = coords.shape[1]
            if size <= leaf_size:
                nodes.append((0, np.inf, len(nodes), low, high, size))
                continue
            axis = (high - low).argmax()
            values = coords[axis]
            threshold = np.partition(values, size // 2)[size // 2]
            if np.count_nonzero(values < threshold) >= np.count_nonzero(
                values > threshold
            ):
                threshold = np.nextafter(threshold, -np.inf)
            nodes.append(
                (axis, threshold, len(nodes) + 1 + len(queue), low, high, size)
            )
            queue += [
                coords.compress(values <= threshold, axis=1),
                coords.compress(values > threshold, axis=1),
            ]
        # The right child is stored at `left + 1`. For a leaf, `left` is the node's own index.
        self.axis, self.cut, self.left, self.low, self.high, self.weight = map(
            np.array, zip(*nodes)
        )
        self.leaves = np.flatnonzero(self.left == np.arange(len(nodes)))

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf whose region contains each point."""
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), int)
        while not np.array_equal(
            children := self.left[nodes]
            + (points[rows, self.axis[nodes]] > self.cut[nodes]),
            nodes,
        ):
            nodes = children
        return np.searchsorted(self.leaves, nodes)

    def enclose(self, low: np.ndarray, high: np.ndarray, weight: np.ndarray) -> None:
        """Set the actual leaf bounding boxes and weights of a tree built from a sample, and propagate them upwards."""
        self.low[self.leaves], self.high[self.leaves], self.weight[self.leaves] = (
            low,
            high,
            weight,
        )
        for node in np.setdiff1d(np.arange(len(self.left)), self.leaves)[::-1]:
            children = slice(self.left[node], self.left[node] + 2)
            self.low[node], self.high[node] = self.low[children].min(axis=0), self.high[
                children
            ].max(axis=0)
            self.weight[node] = self.weight[children].sum()

    def leaves_near(
        self,
        low: np.ndarray,
        high: np.ndarray,
        sq_radii: np.ndarray,
        enough: int | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all (box, leaf) pairs whose squared distance is within the box's entry in `sq_radii`.

        A box's search radius is capped at the farthest corner of any visited node with a weight of at least `enough`.
        Pairs are yielded in batches, each containing all pairs for a range of consecutive boxes.
        """
        batch_size = max(1, MAX_PAIRS_PER_BLOCK // len(self.leaves))
        for start in range(0, len(low), batch_size):
            boxes, leaves = self._descend(
                *(arr[start : start + batch_size] for arr in (low, high, sq_radii)),
                enough,
            )
            yield start + boxes, leaves

    def _descend(
        self,
        low: np.ndarray,
        high: np.ndarray,
        sq_radii: np.ndarray,
        enough: int | None,
    ) -> tuple[np.ndarray, np.ndarray]:
        boxes = np.arange(len(low))
        nodes = np.zeros(len(low), int)
        matches = [np.empty((2, 0), int)]
        sq_radii = sq_radii.copy()
        while len(boxes):
            box_bounds = low.take(boxes, axis=0), high.take(boxes, axis=0)
            node_bounds = self.low.take(nodes, axis=0), self.high.take(nodes, axis=0)
            if enough:
                max_sq_dists = _squared_norm(
                    np.maximum(
                        node_bounds[1] - box_bounds[0], box_bounds[1] - node_bounds[0]
                    )
                )
                np.minimum.at(
                    sq_radii,
                    boxes,
                    np.where(self.weight[nodes] >= enough, max_sq_dists, np.inf),
                )
            gap = np.maximum(
                0,
                np.maximum(
                    node_bounds[0] - box_bounds[1], box_bounds[0] - node_bounds[1]
                ),
            )
            in_range = _squared_norm(gap) <= sq_radii[boxes]
            is_leaf = self.left[nodes] == nodes
            matches.append(np.stack([boxes, nodes])[:, in_range & is_leaf])
            boxes = np.tile(boxes[in_range & ~is_leaf], 2)
            left = self.left[nodes[in_range & ~is_leaf]]
            nodes = np.concatenate([left, left + 1])
        boxes, nodes = np.hstack(matches)
        return boxes, np.searchsorted(self.leaves, nodes)


class PointSet:
    """An in-memory index of distinct points with multiplicities `weights`. All distances and radii are squared."""

    def __init__(self, points: np.ndarray, weights: np.ndarray, leaf_size: int = 64):
        self.points = points
        self.weights = weights
        self.tree = KdTree(points, leaf_size)
        self._members = [
            members for _, members in iter_group_indices(self.tree.leaf_of(points))
        ]
        self._axes = np.ascontiguousarray(points.T)
        # Store one row per leaf so that whole leaves can be copied. Rows are padded with NaN, which is never in range.
        sizes = np.array([len(members) for members in self._members])
        is_used = np.arange(sizes.max()) < sizes[:, None]
        self._leaf_members = np.zeros(is_used.shape, int)
        self._leaf_members[is_used] = np.concatenate(self._members)
        self._leaf_axes = np.where(
            is_used, self._axes.take(self._leaf_members, axis=1), np.nan
        )

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the selected points in column-major order, which NumPy scans several times faster than short rows."""
        return self._axes.take(indices, axis=1).T

    def leaf_distances(
        self, queries: np.ndarray, rows: np.ndarray, leaves: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (query rows, leaf point indices, distances) for each batch of (query row, leaf) pairs."""
        for start in range(0, len(rows), BRUTE_FORCE_PAIRS):
            batch_rows = rows[start : start + BRUTE_FORCE_PAIRS]
            batch_leaves = leaves[start : start + BRUTE_FORCE_PAIRS]
            diffs = self._leaf_axes.take(batch_leaves, axis=1)
            diffs -= queries[batch_rows].T[:, :, None]
            yield batch_rows, self._leaf_members.take(
                batch_leaves, axis=0
            ), _sum_squares_in_place(diffs)

    def blocks(
        self, queries: np.ndarray, sq_radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each batch from `vicinities` together with its distance matrix."""
        for rows, candidates in self.vicinities(queries, sq_radii):
            yield rows, candidates, squared_distances(
                queries[rows], self.take(candidates)
            )

    def vicinities(
        self, queries: np.ndarray, sq_radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query rows, candidate indices). The candidates are a superset of the points in range."""
        # Group queries that share a leaf and have a similar search radius.
        radius_bucket = np.log2(np.clip(sq_radii, 1e-30, 1e30)).astype(int) // 3
        order, offsets = _sort_into_runs(
            self.tree.leaf_of(queries) * 128 + radius_bucket
        )
        if not len(order):
            return
        low, high = (
            ufunc.reduceat(queries[order], offsets[:-1])
            for ufunc in (np.minimum, np.maximum)
        )
        max_sq_radii = np.maximum.reduceat(sq_radii[order], offsets[:-1])
        batches = self.tree.leaves_near(low, high, max_sq_radii)
        group_leaves = (
            (group, leaves[pairs])
            for groups, leaves in batches
            for group, pairs in iter_group_indices(groups)
        )
        for group, leaves in group_leaves:
            coords = self._leaf_axes.take(leaves, axis=1).reshape(len(self._axes), -1)
            diffs = coords.clip(low[group, :, None], high[group, :, None])
            diffs -= coords
            candidates = self._leaf_members.take(leaves, axis=0).compress(
                _sum_squares_in_place(diffs) <= max_sq_radii[group]
            )
            if len(candidates):
                rows = order[offsets[group] : offsets[group + 1]]
                batch_size = max(1, MAX_DISTANCES_PER_BLOCK // len(candidates))
                for start in range(0, len(rows), batch_size):
                    yield rows[start : start + batch_size], candidates

    def kth_distances(
        self, queries: np.ndarray, ks: Sequence[int], bounds: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each query's k-th nearest neighbour distance for each of the ascending `ks`, or infinity if none.

        Duplicates count as separate neighbours. Given upper `bounds` for the largest k, a single search is enough.
        Otherwise the search radius is estimated from the size of the query's leaf and expanded as needed.
        """
        result = np.full((len(queries), len(ks)), np.inf)
        ks = [k for k in ks if k <= self.weights.sum()]
        if not ks:
            return result
        pending = np.arange(len(queries))
        sq_radii = self._likely_reach(queries, ks[-1]) if bounds is None else bounds
        while len(pending):
            for rows, candidates in self.vicinities(queries[pending], sq_radii):
                result[pending[rows], : len(ks)] = self._kth_among(
                    queries[pending[rows]], candidates, ks
                )
            max_kth = result[pending, len(ks) - 1]
            pending = pending[max_kth > sq_radii]
            sq_radii = np.minimum(max_kth, 3 * sq_radii)[max_kth > sq_radii]
        return result

    def _kth_among(
        self, queries: np.ndarray, candidates: np.ndarray, ks: Sequence[int]
    ) -> np.ndarray:
        weights = np.minimum(self.weights[candidates], ks[-1])
        if weights.sum() > MAX_EXPANDED_COPIES * len(candidates):
            return kth_smallest(
                squared_distances(queries, self.take(candidates)), weights, ks
            )
        return _kth_smallest_unweighted(
            squared_distances(queries, self.take(candidates.repeat(weights))), ks
        )

    def _likely_reach(self, queries: np.ndarray, k: int) -> np.ndarray:
        sq_diagonals = _squared_norm(
            self.tree.high[self.tree.leaves] - self.tree.low[self.tree.leaves]
        )
        estimates = (
            sq_diagonals
            * k
            / [4 * self.weights[members].sum() for members in self._members]
        )
        return np.maximum(estimates, 1e-12)[self.tree.leaf_of(queries)]


def squared_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances, summed axis by axis so that a given pair is always bitwise reproducible."""
    (query_coords, point_coords), *other_axes = zip(
        queries.T, np.ascontiguousarray(points.T)
    )
    total = np.subtract.outer(query_coords, point_coords, dtype=float)
    total, scratch = np.square(total, out=total), np.empty_like(total)
    for query_coords, point_coords in other_axes:
        # Nearby queries often have the same hour, in which case a single row can be computed and broadcast.
        num_rows = 1 if (query_coords == query_coords[:1]).all() else len(query_coords)
        diffs = np.subtract(
            query_coords[:num_rows, None], point_coords, out=scratch[:num_rows]
        )
        if num_rows > 1 or diffs.any():
            total += np.square(diffs, out=diffs)
    return total


def kth_smallest(
    distances: np.ndarray, weights: np.ndarray, ks: Sequence[int]
) -> np.ndarray:
    """Return each row's k-th smallest value for each of the ascending `ks`, counting each column `weights` times."""
    weights = np.minimum(weights, ks[-1])
    if weights.mean() > MAX_EXPANDED_COPIES:
        order = distances.argsort(axis=1)
        sorted_dists = np.take_along_axis(distances, order, axis=1)
        cum_weights = weights[order].cumsum(axis=1)
        return np.column_stack(
            [np.where(cum_weights >= k, sorted_dists, np.inf).min(axis=1) for k in ks]
        )
    return _kth_smallest_unweighted(
        distances.take(np.arange(len(weights)).repeat(weights), axis=1), ks
    )


def iter_group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Iterate over the distinct keys in ascending order, each with the indices at which it occurs."""
    order, offsets = _sort_into_runs(keys)
    return zip(
        keys[order[offsets[:-1]]].tolist(),
        (order[start:end] for start, end in pairwise(offsets.tolist())),
    )


def _sort_into_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort order of `keys` and the offsets of the runs of equal keys, including 0 and `len(keys)`."""
    order = np.argsort(keys, kind="stable")
    is_boundary = np.ones(len(keys) + 1, bool)
    sorted_keys = keys[order]
    is_boundary[1:-1] = sorted_keys[1:] != sorted_keys[:-1]
    return order, np.flatnonzero(is_boundary)


def _kth_smallest_unweighted(distances: np.ndarray, ks: Sequence[int]) -> np.ndarray:
    """Compute `kth_smallest` with unit weights. Reorders `distances` in place."""
    result = np.full((len(distances), len(ks)), np.inf)
    for i, k in reversed(list(enumerate(ks))):
        if k <= distances.shape[1]:
            distances.partition(k - 1, axis=1)
            result[:, i], distances = distances[:, k - 1], distances[:, :k]
    return result


def _sum_squares_in_place(diffs: np.ndarray) -> np.ndarray:
    """Sum the squares over the first dimension, in the same order as `squared_distances`. Overwrites `diffs`."""
    total, *other_axes = np.square(diffs, out=diffs)
    for squares in other_axes:
        total += squares
    return total


def _squared_norm(vectors: np.ndarray) -> np.ndarray:
    return sum(np.square(vectors.T))

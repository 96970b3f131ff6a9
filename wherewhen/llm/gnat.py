"""Exact nearest-neighbour search over integer vectors with a geometric near-neighbour access tree (Brin, 1995).

Each node has a few split points and assigns every other entry to the child of its nearest split point. For each
(split point, child) pair, the node stores the range of distances between them. By the triangle inequality, the gap
between that range and a query's distance to the split point is a lower bound on its distance to the child's entries.

Only these bounds use square roots, which are rounded outwards. A child is pruned only if it is strictly farther
than the current best entry, so ties are always visited and are resolved on exact squared distances.
Each node computes those with one matrix product. The product uses float64, which is several times faster, only
when all intermediate sums are integers that float64 represents exactly.
"""

from typing import NamedTuple

import numpy as np

# Relative margin on square roots, far larger than the rounding error of the root and of one subtraction.
ROUNDING_MARGIN = 2.0**-40


class NearestNeighbourResult(NamedTuple):
    """Per query: the index of the nearest entry, its squared distance, and the number of distances computed."""

    index: np.ndarray
    square: np.ndarray
    measured: np.ndarray


class Gnat(NamedTuple):
    """A tree node: split points, their ascending `indexes`, and the distance range per split point and child.

    A split point s is stored as (-2 s, s . s, 1), so its dot product with (q, 1, q . q) is its squared distance to q.
    `longest` is the maximum squared norm of any entry in this subtree.
    """

    indexes: np.ndarray
    splits: np.ndarray
    low: np.ndarray
    high: np.ndarray
    children: list["Gnat"]
    longest: int

    @classmethod
    def of(cls, entries: np.ndarray, degree: int = 16) -> "Gnat":
        """Build a tree from one or more entries. Of any duplicates only the first is kept, as it wins every tie."""
        return _build_node(
            entries, np.sort(np.unique(entries, axis=0, return_index=True)[1]), degree
        )

    def nearest(self, queries: np.ndarray) -> NearestNeighbourResult:
        """Find the nearest entry for each query in one batched search. Ties go to the lowest index."""
        best = NearestNeighbourResult(
            *(
                np.full(len(queries), initial)
                for initial in (0, np.iinfo(np.int64).max, 0)
            )
        )
        sq_norms = _squared_norms(queries)
        fits_float64 = 4 * max(self.longest, int(sq_norms.max(initial=0))) <= 2**53
        augmented = np.column_stack([queries, np.ones_like(sq_norms), sq_norms])
        self._search(
            augmented.astype(float) if fits_float64 else augmented,
            np.arange(len(queries)),
            best,
        )
        return best

    def _search(
        self, queries: np.ndarray, rows: np.ndarray, best: NearestNeighbourResult
    ) -> None:
        if not len(rows):
            return
        sq_dists = self.splits @ queries.take(rows, axis=0).T
        min_sq_dists = sq_dists.min(axis=0).astype(np.int64)
        candidates = np.flatnonzero(min_sq_dists <= best.square[rows])
        candidate_rows = rows[candidates]
        index = self.indexes[sq_dists[:, candidates].argmin(axis=0)]
        sq_dist = min_sq_dists[candidates]
        is_better = (sq_dist < best.square[candidate_rows]) | (
            index < best.index[candidate_rows]
        )
        (
            best.index[candidate_rows[is_better]],
            best.square[candidate_rows[is_better]],
        ) = (index[is_better], sq_dist[is_better])
        best.measured[rows] += len(self.splits)
        if not self.children:
            return

        lower_bounds = np.full((len(self.children), len(rows)), -np.inf)
        for dist_low, dist_high, low, high in zip(
            _sqrt_lower_bound(sq_dists),
            _sqrt_upper_bound(sq_dists),
            self.low,
            self.high,
        ):
            np.maximum(
                lower_bounds,
                np.maximum(low[:, None] - dist_high, dist_low - high[:, None]),
                out=lower_bounds,
            )
        # Each query visits the child with the smallest lower bound first, so that a close match prunes more siblings.
        is_first_child = np.arange(len(lower_bounds))[:, None] == lower_bounds.argmin(
            axis=0
        )
        for visit_mask in (is_first_child, ~is_first_child):
            for child, lower_bound, should_visit in zip(
                self.children, lower_bounds, visit_mask
            ):
                child._search(
                    queries,
                    rows[
                        should_visit
                        & (lower_bound <= _sqrt_upper_bound(best.square[rows]))
                    ],
                    best,
                )


def exact_squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise squared distances between the rows of `left` and `right`, as 64-bit integers."""
    return np.add.outer(_squared_norms(left), _squared_norms(right)) - 2 * (
        left @ right.T
    )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("rd,rd->r", vectors, vectors)


def _build_node(entries: np.ndarray, members: np.ndarray, degree: int) -> Gnat:
    """Build the subtree for `members`, choosing split points by farthest-first traversal."""
    sq_dists = exact_squared_distances(entries[members], entries[members])
    split_positions = [0]
    while len(split_positions) < min(degree, len(members)):
        split_positions.append(int(sq_dists[split_positions].min(axis=0).argmax()))
    split_positions.sort()
    split_sq_dists = sq_dists[split_positions]
    nearest_split = split_sq_dists.argmin(axis=0)
    nearest_split[split_positions] = -1
    child_masks = [
        nearest_split == split for split in np.unique(nearest_split[nearest_split >= 0])
    ]
    low = _sqrt_lower_bound(
        np.array([split_sq_dists[:, mask].min(axis=1) for mask in child_masks]).T
    )
    high = _sqrt_upper_bound(
        np.array([split_sq_dists[:, mask].max(axis=1) for mask in child_masks]).T
    )
    children = [_build_node(entries, members[mask], degree) for mask in child_masks]
    sq_norms = _squared_norms(entries[members])
    splits = np.column_stack([-2 * entries[members], sq_norms, np.ones_like(sq_norms)])[
        split_positions
    ]
    return Gnat(
        members[split_positions], splits, low, high, children, int(sq_norms.max())
    )


def _sqrt_lower_bound(sq_dists: np.ndarray) -> np.ndarray:
    return np.sqrt(sq_dists) * (1 - ROUNDING_MARGIN)


def _sqrt_upper_bound(sq_dists: np.ndarray) -> np.ndarray:
    return np.sqrt(sq_dists) * (1 + ROUNDING_MARGIN)

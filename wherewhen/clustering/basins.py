"""Contract the HDBSCAN mutual-reachability graph to a graph of density basins, one tile at a time.

A point's level is its core distance. A point with a denser point among its nearest neighbours links
to that neighbour at its own level, the lowest level at which it can connect to anything. Following
these links leads to a density peak, and the points that lead to the same peak form its basin. A basin
never splits, so the hierarchy only needs the lowest level at which each pair of basins connects.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from wherewhen.clustering.components import find_roots
from wherewhen.clustering.kdtree import PointSet, iter_group_indices, squared_distances
from wherewhen.clustering.neighbours import Neighbourhood

# Search radius for neighbouring basins, as a multiple of a point's core distance.
RADIUS_FACTOR = 1.25

# Approximate limit on the number of neighbouring points buffered at once.
MAX_LISTED_POINTS = 1_000_000

# Parallel arrays holding the source, target and level of each link.
Links = tuple[np.ndarray, np.ndarray, np.ndarray]


class Basins(NamedTuple):
    """The `peak` and `level` of each point a tile owns, and the boundary links (`contacts`) of its basins.

    Points and peaks are indices into the neighbourhood's records.
    """

    peak: np.ndarray
    level: np.ndarray
    contacts: Links


def find_basins(neighbourhood: Neighbourhood, core_sq: np.ndarray) -> Basins:
    """Find a tile's basins, given the squared core distances `core_sq`."""
    space = neighbourhood.space
    owned = slice(neighbourhood.own)
    halo = np.arange(neighbourhood.own, len(neighbourhood.records))
    # Halo points belong to other tiles and act as their own peaks. Their levels are applied later, once known.
    peak = np.concatenate([_find_density_peaks(space, core_sq), halo])
    level = np.concatenate([np.sqrt(core_sq), np.zeros(len(halo))])
    return Basins(
        peak[owned],
        level[owned],
        prune_boundary_links(
            _find_boundary_links(space, core_sq, peak, level),
            neighbourhood.own,
            len(peak),
        ),
    )


def prune_boundary_links(links: Links, n_owned: int, n_points: int) -> Links:
    """Drop peak-to-point links that cannot affect a merge. The tile owns the first `n_owned` of `n_points` points.

    Many basins can link to the same halo point. A link is redundant if, at or below its level, its basin already
    connects to the basin with the lowest link to that point. This holds regardless of the halo point's own level.
    """
    order = np.argsort(links[2], kind="stable")
    basin, target, level = (column[order] for column in links)
    _, first_idx, inverse = np.unique(target, return_index=True, return_inverse=True)
    closest_basin = basin[first_idx][inverse]
    is_internal = target < n_owned

    def encode_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.minimum(left, right) * n_points + np.maximum(left, right)

    internal_keys, first_idx = np.unique(
        np.append(encode_pair(basin, target)[is_internal], n_points**2),
        return_index=True,
    )
    lookup_keys = encode_pair(basin, closest_basin)
    positions = np.searchsorted(internal_keys, lookup_keys)
    is_redundant = (internal_keys[positions] == lookup_keys) & (
        np.append(level[is_internal], np.inf)[first_idx][positions] <= level
    )
    keep_mask = is_internal | ~is_redundant
    return basin[keep_mask], target[keep_mask], level[keep_mask]


def _concat_links(chunks: list[Links]) -> Links:
    empty_links = (np.empty(0, int), np.empty(0, int), np.empty(0))
    return tuple(map(np.concatenate, zip(empty_links, *chunks)))


def _find_density_peaks(space: PointSet, core_sq: np.ndarray) -> np.ndarray:
    """Return the density peak of each owned point.

    Most points have a denser neighbour in their own k-d tree leaf, so few need a full radius search.
    """
    by_rank = core_sq.argsort(kind="stable")
    owned_points = space.points[: len(core_sq)]
    rank = np.concatenate(
        [by_rank.argsort(), np.arange(len(core_sq), len(space.points))]
    )
    best_rank = rank[: len(core_sq)].copy()

    def search_leaves(point_indices: np.ndarray, leaves: np.ndarray) -> None:
        for rows, neighbours, distances in space.leaf_distances(
            owned_points, point_indices, leaves
        ):
            np.minimum.at(
                best_rank,
                rows,
                np.where(
                    distances <= core_sq[rows, None], rank.take(neighbours), len(rank)
                ).min(axis=1),
            )

    search_leaves(np.arange(len(core_sq)), space.tree.leaf_of(owned_points))
    candidates = np.flatnonzero(best_rank == rank[: len(core_sq)])
    for rows, leaves in space.tree.leaves_near(
        owned_points[candidates], owned_points[candidates], core_sq[candidates]
    ):
        search_leaves(candidates[rows], leaves)
    return find_roots(by_rank[best_rank])


def _find_boundary_links(
    space: PointSet, core_sq: np.ndarray, peak: np.ndarray, level: np.ndarray
) -> Links:
    """Return the lowest-level link from each owned basin to each neighbouring basin or halo point."""
    links_by_basin = {}
    min_level = np.full(len(peak), np.inf)
    empty_links = _concat_links([])
    for basin, chunks in _iter_basin_neighbours(space, core_sq, peak):
        _, targets, levels = links_by_basin.get(basin, empty_links)
        min_level[targets] = levels
        # Process the densest chunks first, so most later neighbours cannot lower any link and are skipped.
        for members, neighbours in sorted(
            chunks, key=lambda chunk: level[chunk[0]].min()
        ):
            neighbours = neighbours[
                np.maximum(level[neighbours], level[members].min())
                < min_level[peak[neighbours]]
            ]
            distances_sq = squared_distances(
                space.points[members], space.take(neighbours)
            )
            lengths = np.sqrt(
                np.maximum(distances_sq, core_sq[members, None], out=distances_sq).min(
                    axis=0
                )
            )
            np.minimum.at(
                min_level, peak[neighbours], np.maximum(lengths, level[neighbours])
            )
        targets = np.union1d(
            targets, peak[np.concatenate([neighbours for _, neighbours in chunks])]
        )
        links_by_basin[basin] = (
            np.full(len(targets), basin),
            targets,
            min_level[targets],
        )
        min_level[targets] = np.inf
    return _concat_links(list(links_by_basin.values()))


def _iter_basin_neighbours(
    space: PointSet, core_sq: np.ndarray, peak: np.ndarray
) -> Iterator[tuple[int, list]]:
    """Yield each basin with chunks of (member points, nearby points of other basins). A basin may repeat."""
    chunks_by_basin, n_buffered = defaultdict(list), 0
    for rows, neighbours in space.vicinities(
        space.points[: len(core_sq)], core_sq * RADIUS_FACTOR**2
    ):
        for basin, members in iter_group_indices(peak[rows]):
            chunks_by_basin[basin].append(
                (rows[members], neighbours[peak[neighbours] != basin])
            )
            n_buffered += len(neighbours)
        if n_buffered >= MAX_LISTED_POINTS:
            yield from chunks_by_basin.items()
            chunks_by_basin, n_buffered = defaultdict(list), 0
    yield from chunks_by_basin.items()

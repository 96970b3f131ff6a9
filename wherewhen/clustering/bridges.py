"""Link density peaks across gaps that no point's neighbourhood spans.

Each peak links to its nearest peaks. The locally densest peaks then repeat this among themselves until one
remains, which connects the whole graph. The neighbour search is exact, so the links do not depend on tiling.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wherewhen.clustering.distinct import DistinctPoints
from wherewhen.clustering.kdtree import PointSet
from wherewhen.clustering.neighbours import (
    TILE_FACTOR,
    Neighbourhood,
    map_neighbourhoods,
)
from wherewhen.operators.blocks import as_matrix
from wherewhen.runtime import pin, checkpoint_and_count

# Number of nearest peaks that each peak is linked to, counting itself.
MAX_BRIDGED_PEAKS = 8

# This many peaks fit in a single tile, so one task runs all the remaining rounds.
FINAL_ROUND_PEAKS = TILE_FACTOR**2


def bridge_peaks(
    peaks: DataFrame, features: Sequence[str], tile_points: int
) -> DataFrame:
    """Return links (a, b, level) connecting `peaks`, which must be checkpointed and have `point` and `level` columns."""

    def find_tile_neighbours(neighbourhood: Neighbourhood) -> Iterator[pa.RecordBatch]:
        ids = neighbourhood.records["point"]
        for a, b, lengths in _iter_pairs_within_radius(
            neighbourhood.space, neighbourhood.records["kth"][: neighbourhood.own, 0]
        ):
            yield pa.record_batch({"a": ids[a], "b": ids[b], "length": lengths})

    def bridge_remaining_peaks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (batch_list := list(batches)):
            return
        remaining = pa.Table.from_batches(batch_list).sort_by(
            [("level", "ascending"), ("point", "ascending")]
        )
        while len(remaining) > 1:
            ids = remaining["point"].to_numpy()
            levels = remaining["level"].to_numpy()
            is_densest = np.ones(len(remaining), bool)
            space = PointSet(
                as_matrix(remaining.select(features)), np.ones(len(remaining), int)
            )
            radii_sq = space.kth_distances(
                space.points, [min(MAX_BRIDGED_PEAKS, len(remaining))]
            )[:, 0]
            for a, b, lengths in _iter_pairs_within_radius(space, radii_sq):
                less_dense = np.maximum(a, b)
                is_densest[less_dense] = False
                yield pa.record_batch(
                    {
                        "a": ids[a],
                        "b": ids[b],
                        "level": np.maximum(lengths, levels[less_dense]),
                    }
                )
            remaining = remaining.filter(is_densest)

    peaks, n_peaks, links = (
        peaks.selectExpr("point", "level", "1L AS weight", *features),
        peaks.count(),
        [],
    )
    while n_peaks > max(min(tile_points, FINAL_ROUND_PEAKS), MAX_BRIDGED_PEAKS):
        points = DistinctPoints(peaks, list(features), peaks, n_peaks)
        schema = "a bigint, b bigint, length double"
        pairs = map_neighbourhoods(
            points, [MAX_BRIDGED_PEAKS], find_tile_neighbours, schema, tile_points
        )
        for endpoint in "ab":
            pairs = pairs.join(
                peaks.selectExpr(
                    f"point AS {endpoint}", f"struct(level, point) AS rank_{endpoint}"
                ),
                endpoint,
            )
        pairs = pin(
            pairs.selectExpr("a", "b", "length", "greatest(rank_a, rank_b) AS thinner")
        )
        links.append(
            pairs.selectExpr("a", "b", "greatest(length, thinner.level) AS level")
        )
        peaks, n_peaks, _ = checkpoint_and_count(
            peaks.join(pairs.select("thinner.point"), "point", "left_anti")
        )
    return reduce(
        DataFrame.union,
        links,
        peaks.repartition(1).mapInArrow(
            bridge_remaining_peaks, "a bigint, b bigint, level double"
        ),
    )


def _iter_pairs_within_radius(
    space: PointSet, radii_sq: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (point, neighbour, distance) arrays for the first `len(radii_sq)` points, given their squared radii."""
    for rows, neighbours, distances_sq in space.blocks(
        space.points[: len(radii_sq)], radii_sq
    ):
        i, j = np.nonzero(
            (distances_sq <= radii_sq[rows, None]) & (rows[:, None] != neighbours)
        )
        yield rows[i], neighbours[j], np.sqrt(distances_sq[i, j])

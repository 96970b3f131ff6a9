"""Exact k-th nearest neighbours of all points.

A k-d tree cuts space into tiles of about equal size, however uneven the density, and each tile
goes to one task. The distance to the k-th neighbour within the tile is an upper bound. Points whose
bound reaches into other tiles visit them, and bring home just those points that could be nearer.
The others are the tile's inner points, whose distances are final after the first search.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wherewhen.clustering.distinct import DistinctPoints
from wherewhen.clustering.kdtree import (
    KdTree,
    PointSet,
    iter_group_indices,
    kth_smallest,
)
from wherewhen.operators.blocks import as_matrix
from wherewhen.runtime import column_names, collect_arrow_bounded, pin

# Tiles follow from the number of points alone, so that they are the same on any cluster. A tile has
# `TILE_FACTOR` times the square root of that number, and `MOST_TILE_POINTS` at most.
TILE_FACTOR, MOST_TILE_POINTS = 64, 200_000

# The tree of tiles is cut from a sample and sent to every task. Beyond this many tiles they grow instead.
MOST_TILES, SAMPLE_PER_TILE = 65_536, 128

MESSAGE_SCHEMA = "tile bigint, sender bigint, block binary"

# The address of the parcels that hold the tiles' bounding boxes.
BOXES_SENDER = -1

# Stands for a distance that no later step reads. Unlike real distances, it all but vanishes in a compressed shuffle.
OMITTED_DISTANCE = -1.0

# Stands for a null id, which NumPy's integers cannot hold. A row that really has this id is merely joined like those.
NO_ID = -1


class Neighbourhood(NamedTuple):
    """A tile's `own` points, and then the other points that are among their nearest.

    `records` has the fields `at`, `weight` and `point`. For own points, `kth` holds the squared
    distance to the k-th nearest point for each k, which is infinite if there are too few points.
    """

    records: np.ndarray
    own: int
    space: PointSet


def core_distances(
    distinct: DistinctPoints,
    ks: Sequence[int],
    tile_points: int = MOST_TILE_POINTS,
    ids_only: bool = False,
) -> DataFrame:
    """Add `core_<k>` to every row: the k-th smallest of its distances to all rows, its own being the first.

    With `ids_only`, the rows keep just their `row_id`. A point that occurs once already has the id of its row,
    so then only the repeated points are joined back to the rows.
    """
    ks = sorted(ks)
    cores = [f"core_{k}" for k in ks]
    schema = "sole_row bigint, " + ", ".join(
        f"{name} double" for name in [*distinct.features, *cores]
    )

    def describe_points(own: np.ndarray) -> Iterator[pa.RecordBatch]:
        needs_join = (
            (own["weight"] > 1)
            | (own["point"] == NO_ID)
            | np.isnan(own["at"]).any(axis=1)
        )
        sole_rows = pa.array(own["point"], mask=needs_join)
        distances = [
            pa.array(column, mask=np.isinf(column)) for column in np.sqrt(own["kth"]).T
        ]
        yield pa.record_batch(
            [sole_rows, *own["at"].T, *distances], names=column_names(schema)
        )

    def describe(nearby: Neighbourhood) -> Iterator[pa.RecordBatch]:
        return describe_points(nearby.records[: nearby.own])

    distinct = distinct._replace(
        points=distinct.points.withColumn("point", F.coalesce("point", F.lit(NO_ID)))
    )
    found = pin(
        map_neighbourhoods(
            distinct, ks, describe, schema, tile_points, describe_inner=describe_points
        )
    )
    if not ids_only:
        return distinct.to_rows(found.drop("sole_row"))
    joined = distinct.to_rows(
        found.filter("sole_row IS NULL").drop("sole_row"), is_partial=True
    )
    return joined.select("row_id", *cores).union(
        found.filter("sole_row IS NOT NULL").select("sole_row", *cores)
    )


def map_neighbourhoods(
    distinct: DistinctPoints,
    ks: Sequence[int],
    describe: Callable[[Neighbourhood], Iterator[pa.RecordBatch]],
    schema: str,
    tile_points: int = MOST_TILE_POINTS,
    stretch: float = 1.0,
    describe_inner: Callable[[np.ndarray], Iterator[pa.RecordBatch]] | None = None,
) -> DataFrame:
    """What `describe` makes of each tile, once its points know their neighbours for the ascending `ks`.

    With a `stretch`, the nearest points of other tiles are also brought from that many times further away.
    Work that needs no whole tiles can take the records of inner points with `describe_inner`, where they were
    found. Then only a tile's other points are `own` to `describe`, and far less is shuffled.
    """
    tree = _build_tile_tree(distinct, tile_points)
    tiles = len(tree.leaves)
    features = distinct.features
    record = np.dtype(
        [
            ("at", float, (len(features),)),
            ("weight", int),
            ("point", int),
            ("kth", float, (len(ks),)),
        ]
    )

    def find_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "tile", pa.array(tree.leaf_of(as_matrix(batch.select(features))))
            )

    def search_home(points: pa.Table) -> Iterator[pa.RecordBatch]:
        points, own = points.sort_by("point"), np.zeros(len(points), record)
        own["at"], own["weight"], own["point"] = (
            as_matrix(points.select(features)),
            points["weight"],
            points["point"],
        )
        tile = points["tile"][0].as_py()
        own["kth"] = _to_point_set(own).kth_distances(own["at"], ks)
        corners = np.zeros(2, record)
        corners["at"], corners["weight"] = (
            own["at"].min(axis=0),
            own["at"].max(axis=0),
        ), own["weight"].sum()
        yield from _serialize_messages(
            [(tile, tile, own), (BOXES_SENDER, tile, corners)]
        )

    def finish_inner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for home, _, own in _deserialize_messages(batch, record):
                visitors, _ = _find_candidate_tiles(tree, home, own, ks[-1], stretch)
                yield from describe_inner(np.delete(own, visitors))

    def send_visitors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for home, _, own in _deserialize_messages(batch, record):
                visitors, hosts = _find_candidate_tiles(
                    tree, home, own, ks[-1], stretch
                )
                if describe_inner:
                    own = _keep_search_bounds(own, visitors)
                yield from _serialize_messages([(home, home, own)])
                yield from _serialize_messages(
                    (host, home, own[visitors[rows]])
                    for host, rows in iter_group_indices(hosts)
                )

    def answer_visitors(parcels: pa.Table) -> Iterator[pa.RecordBatch]:
        tile, own, visitors = _read_tile_messages(parcels, record)
        space = _to_point_set(own)
        yield from _serialize_messages(
            [
                (
                    tile,
                    tile,
                    (
                        own[_find_border_points(space, own, ks[-1])]
                        if describe_inner
                        else own
                    ),
                )
            ]
        )
        for home, group in visitors.items():
            yield from _serialize_messages(
                [
                    (
                        home,
                        tile,
                        own[_mark_query_neighbours(space, group, ks[-1], stretch)],
                    )
                ]
            )

    def finish(parcels: pa.Table) -> Iterator[pa.RecordBatch]:
        tile, own, answers = _read_tile_messages(parcels, record)
        records = np.concatenate([own, *answers.values()])
        if describe_inner:
            own = own[own["kth"][:, -1] != OMITTED_DISTANCE]
            travelled = np.arange(len(own))
        else:
            travelled = np.unique(_find_candidate_tiles(tree, tile, own, ks[-1])[0])
        space = _to_point_set(records)
        records["kth"][travelled] = space.kth_distances(
            own["at"][travelled], ks, own["kth"][travelled, -1]
        )
        yield from describe(Neighbourhood(records, len(own), space))

    placed = distinct.points.mapInArrow(
        find_tiles, distinct.points.selectExpr("*", "0L AS tile").schema
    )
    searched = pin(_apply_per_tile(placed, tiles, search_home, MESSAGE_SCHEMA))
    if distinct.size:
        boxes = sorted(searched.filter(f"tile = {BOXES_SENDER}").collect())
        low, high = np.stack(
            [np.frombuffer(box.block, record) for box in boxes], axis=1
        )
        tree.enclose(low["at"], high["at"], low["weight"])
    homes = searched.filter(f"tile != {BOXES_SENDER}")
    visiting = homes.mapInArrow(send_visitors, MESSAGE_SCHEMA)
    finished = _apply_per_tile(
        _apply_per_tile(visiting, tiles, answer_visitors, MESSAGE_SCHEMA),
        tiles,
        finish,
        schema,
    )
    return (
        finished.union(homes.mapInArrow(finish_inner, schema))
        if describe_inner
        else finished
    )


def _build_tile_tree(distinct: DistinctPoints, tile_points: int) -> KdTree:
    tiles = min(
        math.ceil(
            max(math.sqrt(distinct.size) / TILE_FACTOR, distinct.size / tile_points)
        ),
        MOST_TILES,
    )
    if tiles <= 1:
        return KdTree(np.zeros((1, len(distinct.features))), leaf_size=1)
    drawn = distinct.points.filter(
        f"pmod(xxhash64(point), {distinct.size}) < {tiles * SAMPLE_PER_TILE}"
    )
    sample = as_matrix(
        collect_arrow_bounded(
            drawn.select(distinct.features), 2 * tiles * SAMPLE_PER_TILE, "drawn points"
        )
    )
    return KdTree(sample, leaf_size=len(sample) // tiles + 1)


def _find_candidate_tiles(
    tree: KdTree, home: int, own: np.ndarray, k: int, stretch: float = 1.0
) -> tuple[np.ndarray, np.ndarray]:
    """The (point, other tile) pairs that are close enough to change a point's distances."""
    parts = tree.leaves_near(
        own["at"], own["at"], own["kth"][:, -1] * stretch**2, enough=k
    )
    away = [(points[tiles != home], tiles[tiles != home]) for points, tiles in parts]
    return tuple(map(np.concatenate, zip(*away)))


def _keep_search_bounds(own: np.ndarray, visitors: np.ndarray) -> np.ndarray:
    """A tile's records without distances, but for the largest one of each visitor, which bounds its search."""
    bare = own.copy()
    bare["kth"] = OMITTED_DISTANCE
    bare["kth"][visitors, -1] = own["kth"][visitors, -1]
    return bare


def _find_border_points(space: PointSet, own: np.ndarray, k: int) -> np.ndarray:
    """The places of the points that have a bound, and then of the inner points that are among their k nearest."""
    has_bound = own["kth"][:, -1] != OMITTED_DISTANCE
    is_near = _mark_query_neighbours(space, own[has_bound], k, stretch=1.0)
    return np.concatenate(
        [np.flatnonzero(has_bound), np.flatnonzero(is_near & ~has_bound)]
    )


def _mark_query_neighbours(
    space: PointSet, visitors: np.ndarray, k: int, stretch: float
) -> np.ndarray:
    """Marks the points that are both among some visitor's k nearest here, and within its bound from home."""
    wanted = np.zeros(len(space.points), bool)
    bounds = visitors["kth"][:, -1] * stretch**2
    for rows, near, distances in space.blocks(visitors["at"], bounds):
        limits = np.minimum(
            bounds[rows, None], kth_smallest(distances, space.weights[near], [k])
        )
        wanted[near[(distances <= limits).any(axis=0)]] = True
    return wanted


def _to_point_set(records: np.ndarray) -> PointSet:
    return PointSet(records["at"].copy(), records["weight"].copy())


def _apply_per_tile(
    rows: DataFrame, tiles: int, work: Callable[[pa.Table], Iterator], schema: str
) -> DataFrame:
    """Shuffle rows by their `tile`, and give each tile a task of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if arrived := list(batches):
            yield from work(pa.Table.from_batches(arrived))

    return rows.repartitionById(tiles, rows.tile.cast("int")).mapInArrow(run, schema)


def _serialize_messages(
    parcels: Iterable[tuple[int, int, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    for tile, sender, records in parcels:
        if len(records):
            yield pa.record_batch(
                {"tile": [tile], "sender": [sender], "block": [records.tobytes()]}
            )


def _deserialize_messages(
    parcels: pa.RecordBatch | pa.Table, record: np.dtype
) -> Iterator[tuple[int, int, np.ndarray]]:
    """The records share the memory of their parcels."""
    for tile, sender, block in zip(*parcels.columns):
        yield tile.as_py(), sender.as_py(), np.frombuffer(block.as_buffer(), record)


def _read_tile_messages(
    parcels: pa.Table, record: np.dtype
) -> tuple[int, np.ndarray, dict[int, np.ndarray]]:
    """One tile's number, its own records, and the records from each other sender."""
    tile = parcels["tile"][0].as_py()
    received = {
        sender: records for _, sender, records in _deserialize_messages(parcels, record)
    }
    return tile, received.pop(tile), dict(sorted(received.items()))

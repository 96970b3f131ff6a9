"""HDBSCAN (Campello et al., 2013) on all points, for several minimum cluster sizes at once.

Exact core distances come from `neighbours`, `basins` shrinks the points to a much smaller graph,
`bridges` connects it, `chains` builds its hierarchy, and `selection` finds the most stable clusters in that.
Each size has a graph of its own, and all of them go through these steps in the same jobs.

Links much longer than the core distances of both their points are measured between peaks only, so a
merge across a wide, empty gap can come late. Everything else is exact: there is no ladder of levels.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wherewhen.clustering.basins import RADIUS_FACTOR, find_basins
from wherewhen.clustering.bridges import bridge_peaks
from wherewhen.clustering.chains import graph_index_sql
from wherewhen.clustering.distinct import NOISE, DistinctPoints
from wherewhen.clustering.neighbours import (
    MOST_TILE_POINTS,
    Neighbourhood,
    map_neighbourhoods,
)
from wherewhen.clustering.selection import select_clusters
from wherewhen.functions.basics import collection_literal
from wherewhen.operators.joins import join_lookup
from wherewhen.operators.ordering import MOST_TASK_ROWS, POSITION, number_rows
from wherewhen.runtime import column_names, pin, run_concurrently


def hdbscan(
    distinct: DistinctPoints,
    min_cluster_size: int = 100,
    tile_points: int = MOST_TILE_POINTS,
    task_rows: int = MOST_TASK_ROWS,
) -> DataFrame:
    """Add `cluster` to every row: the most stable cluster that holds it, or -1 for noise.

    Clusters are numbered from 0 by their lowest `row_id`. `task_rows` changes only the plan.
    """
    labelled = _label_points(
        distinct, [min_cluster_size], tile_points, task_rows
    ).dropna()
    numbers = number_rows(
        labelled.groupBy("cluster").agg(F.min("point").alias("first")), "first"
    )
    numbered = join_lookup(labelled, numbers, ["cluster"], F.col("point")).select(
        "point", POSITION
    )
    numbered = distinct.points.join(numbered, "point", "left")
    return distinct.to_rows(
        numbered.select(
            *distinct.features, F.coalesce(POSITION, F.lit(NOISE)).alias("cluster")
        )
    )


def hdbscan_sweep(
    distinct: DistinctPoints, min_cluster_sizes: Sequence[int]
) -> DataFrame:
    """For each minimum cluster size, the number of clusters and the percentage of noise."""
    sizes = sorted(set(min_cluster_sizes))
    labelled = _label_points(_renumber_ids_on_overflow(distinct, len(sizes)), sizes)
    size = F.get(
        collection_literal(sizes, "array<int>"),
        F.expr(graph_index_sql("point", len(sizes))).cast("int"),
    )
    totals = labelled.groupBy(size.alias("min_cluster_size")).agg(
        F.expr("sum(weight) AS n_points"),
        F.expr("count(DISTINCT cluster) AS n_clusters"),
        F.expr(
            "bround(100 * sum(IF(cluster IS NULL, weight, 0)) / sum(weight), 1) AS noise_pct"
        ),
    )
    return totals.coalesce(1).sortWithinPartitions("min_cluster_size")


def _renumber_ids_on_overflow(distinct: DistinctPoints, graphs: int) -> DistinctPoints:
    """If an id is too large to be multiplied by `graphs`, the points are numbered anew in the same order."""
    limit = (1 << 63) // graphs - 1
    if distinct.points.filter(~F.col("point").between(-limit, limit)).isEmpty():
        return distinct
    numbered = number_rows(distinct.points, "point").rows
    return distinct._replace(
        points=numbered.withColumn("point", F.col(POSITION)).drop(POSITION)
    )


def _compute_tile_basins(
    distinct: DistinctPoints, sizes: Sequence[int], tile_points: int
) -> DataFrame:
    """Pinned rows of (`point`, `peak`, `level`). A point has an id in the graph of each size.

    A `member` joins its peak's basin at that level. Any other row is an outside point that the basin touches.
    """
    if sizes[0] < 2:
        raise ValueError("The minimum cluster size must be at least 2")
    schema = "member boolean, point bigint, peak bigint, weight bigint, level double"
    schema += "".join(f", {name} double" for name in distinct.features)

    def describe(nearby: Neighbourhood) -> Iterator[pa.RecordBatch]:
        for graph, core in enumerate(nearby.records["kth"][: nearby.own].T):
            basins = find_basins(nearby, core)
            ids = nearby.records["point"] * len(sizes) + graph
            members = basins.peak, np.arange(nearby.own), basins.level
            for member, (peaks, points, levels) in (
                (True, members),
                (False, basins.contacts),
            ):
                records = nearby.records[points]
                columns = [
                    np.full(len(points), member),
                    ids[points],
                    ids[peaks],
                    records["weight"],
                    levels,
                ]
                yield pa.record_batch(
                    [*columns, *records["at"].T], names=column_names(schema)
                )

    return pin(
        map_neighbourhoods(
            distinct, sizes, describe, schema, tile_points, RADIUS_FACTOR
        )
    )


def _label_points(
    distinct: DistinctPoints,
    sizes: Sequence[int],
    tile_points: int = MOST_TILE_POINTS,
    task_rows: int = MOST_TASK_ROWS,
) -> DataFrame:
    """The points of all the graphs. Noise has no `cluster`."""
    found = _compute_tile_basins(distinct, sizes, tile_points)
    members = found.filter("member")
    contacts = found.filter("NOT member")
    # Both are read many times, and are far smaller without the contacts.
    parts = members.select("point", "peak", "weight", "level"), members.filter(
        "point = peak"
    )
    members, peaks = run_concurrently(
        found.sparkSession, [partial(pin, part) for part in parts]
    )
    touched = members.selectExpr("point", "peak AS b", "level AS its_level")
    links = contacts.join(touched, "point").selectExpr(
        "peak AS a", "b", "greatest(level, its_level) AS level"
    )
    by_graph = [
        peaks.filter(F.expr(graph_index_sql("peak", len(sizes))) == number)
        for number in range(len(sizes))
    ]
    bridging = [
        partial(bridge_peaks, own, distinct.features, tile_points) for own in by_graph
    ]
    links = reduce(
        DataFrame.union, run_concurrently(found.sparkSession, bridging), links
    )
    return select_clusters(members, links, sizes, task_rows)

"""Connected components of a graph of any size and diameter."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wherewhen.operators.blocks import as_matrix
from wherewhen.operators.joins import join_lookup
from wherewhen.runtime import Counted, checkpoint_and_count

# Maximum number of edges that a task holds in memory at once.
MAX_EDGES_PER_TASK = 2_000_000

STAR_SCHEMA = "node bigint, component bigint"


def connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> Counted:
    """Return (node, component) rows for the graph defined by the two id columns of `edges`.

    A component's id is its lowest node id, and that node has no row in the result.

    Each task first contracts its own edges to stars, which usually leaves few enough for a single task to
    finish. While too many remain, large-star and small-star steps alternate (Kiveris et al., 2014).
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = [np.empty((0, 2), int)]
        for batch in batches:
            if sum(map(len, buffer)) + len(batch) > max_edges_per_task:
                yield _contract_to_stars(np.vstack(buffer))
                del buffer[1:]
            buffer.append(as_matrix(batch))
        yield _contract_to_stars(np.vstack(buffer))

    stars = checkpoint_and_count(edges.mapInArrow(contract_partition, STAR_SCHEMA))
    while stars.size > max_edges_per_task:
        previous = stars
        stars = checkpoint_and_count(
            _small_star(checkpoint_and_count(_large_star(stars)))
        )
        if stars.size == previous.size and stars.rows.subtract(previous.rows).isEmpty():
            return stars
    return checkpoint_and_count(
        stars.rows.coalesce(1).mapInArrow(contract_partition, STAR_SCHEMA)
    )


def with_component(
    df: DataFrame, node_col: str, output_col: str, components: Counted
) -> DataFrame:
    """Add the component of `node_col` as `output_col`. A node missing from `components` is its own component."""
    lookup = components.with_rows(components.rows.toDF(node_col, output_col))
    row_struct = F.struct(*df.columns)
    return join_lookup(df, lookup, [node_col], row_struct, "left").withColumn(
        output_col, F.coalesce(output_col, node_col)
    )


def find_roots(parents: np.ndarray) -> np.ndarray:
    """Return the root of each node in a parent array, using pointer jumping."""
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    return parents


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(-1, 2)
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(roots, endpoints.max(axis=1), endpoints.min(axis=1))
        roots = find_roots(roots)
        endpoints = roots[endpoints]
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "component": nodes[roots[has_parent]]}
    )


def _large_star(edges: Counted) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood. Edges point from high to low id."""
    min_neighbours = edges.with_rows(
        edges.rows.groupBy("node").min("component").toDF("component", "lowest")
    )
    joined = join_lookup(
        edges.rows, min_neighbours, ["component"], F.col("node"), "left"
    )
    return joined.selectExpr("node", "coalesce(lowest, component) AS component")


def _small_star(edges: Counted) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.with_rows(
        edges.rows.groupBy("node").min("component").toDF("node", "lowest")
    )
    joined = join_lookup(edges.rows, min_neighbours, ["node"], F.col("component"))
    return joined.selectExpr(
        "IF(component = lowest, node, component) AS node", "lowest AS component"
    ).distinct()

"""The hierarchy in which basins merge as the distance limit rises, from Borůvka's rounds over their links.

In a round, every node takes its lowest link, and the nodes so connected become one node of the next round.
The links that are taken make a minimum spanning tree, and each round at least halves the nodes.

Below the level of its lowest link, its `end`, a node meets nothing outside. Until then it is one piece that
only grows, as its points and the nodes that it was made of join at their own levels. Such a stretch of the
hierarchy is a chain, and is named by its `round` and `node`. A basin passes through at most one chain per round
on its way to the root, so the whole hierarchy is one short list per basin, and no task ever holds a subtree.

Several graphs can take their rounds in the same jobs. The remainder of a node's id then tells its graph.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wherewhen.clustering.components import connected_components, with_component
from wherewhen.operators.joins import join_lookup
from wherewhen.runtime import (
    Counted,
    create_local_dataframe,
    pin,
    checkpoint_and_compact,
    checkpoint_and_count,
)

PATH_SCHEMA = "peak bigint, path array<struct<round: int, node: bigint, end: double>>"


def graph_index_sql(node: str, graphs: int) -> str:
    """SQL for the number of the graph that a node belongs to."""
    return f"pmod({node}, {graphs})"


def paths_to_root(links: DataFrame, graphs: int = 1) -> Counted:
    """For each `peak` that the `links` (a, b, level) connect, the chains that hold it in turn. The last never ends."""
    rounds = list(_boruvka_rounds(links))
    root = f"array(named_struct('round', {len(rounds)}, 'node', {graph_index_sql('node', graphs)}, 'end', double('inf')))"
    paths = Counted(
        create_local_dataframe(links.sparkSession, [], PATH_SCHEMA), 0, {"path": 0}
    )
    for number, nodes in reversed(list(enumerate(rounds))):
        # A chain that ends before a node has joined it never holds that node.
        later = f"filter(coalesce(path, {root}), chain -> chain.end > level)"
        path = f"array_prepend({later}, named_struct('round', {number}, 'node', node, 'end', level)) AS path"
        paths = checkpoint_and_count(
            join_lookup(nodes, paths, ["peak"], F.col("node"), "left").selectExpr(
                "node AS peak", path
            )
        )
    return paths


def _boruvka_rounds(links: DataFrame) -> Iterator[DataFrame]:
    """Each round's nodes, with the `level` of their lowest link and the next round's node, its lowest `peak`."""
    while (between := _min_link_per_pair(links)).size:
        ends = between.rows.selectExpr("stack(2, a, b, b, a) AS (node, other)", "level")
        lowest = (
            ends.groupBy("node")
            .agg(F.expr("min(struct(level, other)) AS link"))
            .select("node", "link.*")
        )
        taken = pin(lowest)
        merged = connected_components(taken.select("node", "other"))
        yield with_component(taken, "node", "peak", merged)
        links = with_component(
            with_component(between.rows, "a", "ours", merged), "b", "theirs", merged
        )
        links = links.selectExpr("ours AS a", "theirs AS b", "level")


def _min_link_per_pair(links: DataFrame) -> Counted:
    pairs = links.filter("a != b").groupBy(
        F.expr("least(a, b) AS a"), F.expr("greatest(a, b) AS b")
    )
    return checkpoint_and_compact(pairs.agg(F.expr("min(level) AS level")))

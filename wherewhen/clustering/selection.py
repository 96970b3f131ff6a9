"""Select the most stable clusters of a basin graph using joins, aggregations and cumulative sums over its `chains`.

Everything that merges into a chain at the same level is aggregated into one event. Once a chain reaches the minimum
cluster size, each merge with another large component starts a new span. A span's stability is the integral of its
size over 1 / level, computed from cumulative sums. Its gain is that stability minus the best total stability of the
components merged so far. Bottom-up cluster selection then reduces to one choice per chain: the span with the
highest gain, unless that gain is negative. Chains in the same round are independent.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wherewhen.clustering.chains import graph_index_sql, paths_to_root
from wherewhen.functions.basics import sql_double
from wherewhen.operators.joins import join_lookup
from wherewhen.operators.ordering import MOST_TASK_ROWS, with_earlier
from wherewhen.runtime import (
    Counted,
    create_local_dataframe,
    pin,
    checkpoint_and_compact,
    checkpoint_and_count,
)

CHAIN_KEY = ["round", "node"]

# A chain's cluster contains everything that merged into it below `cut`. At level `end`, the chain passes the `best`
# total stability to its `parent`. That total exceeds the stability of its last span's cluster by `slack`.
SELECTION_SCHEMA = """round int, node bigint, cut double, end double, parent struct<round: int, node: bigint>,
    best double, slack double"""


def select_clusters(
    members: DataFrame,
    edges: DataFrame,
    min_sizes: Sequence[int],
    task_rows: int = MOST_TASK_ROWS,
) -> DataFrame:
    """Return (point, weight, cluster) for points that join their `peak`'s basin at `level`. Noise has a null cluster.

    There is one graph per entry in `min_sizes`. Its `edges` (a, b, level) connect all peaks that `graph_index_sql`
    assigns to it. `task_rows` affects only the query plan, not the result.
    """
    paths = paths_to_root(edges, len(min_sizes))
    spans = _spans(_build_merge_events(members, paths, min_sizes), min_sizes, task_rows)
    selections = [create_local_dataframe(members.sparkSession, [], SELECTION_SCHEMA)]
    for round_number in sorted(spans.rows.agg(F.collect_set("round")).first()[0]):
        selections.append(
            pin(
                _evaluate_round(
                    round_number, spans, reduce(DataFrame.union, selections), task_rows
                )
            )
        )
    cuts = spans.with_rows(
        reduce(DataFrame.union, selections).select(*CHAIN_KEY, "cut").dropna()
    )

    # The selected clusters that contain a basin are nested, so keep only the outermost one.
    path_steps = paths.rows.selectExpr(
        "peak", "path", "posexplode(path) AS (place, chain)"
    )
    path_steps = path_steps.selectExpr(
        "peak",
        "chain.round",
        "chain.node",
        "coalesce(get(path, place - 1).end, 0) AS entered",
    )
    enclosing = join_lookup(path_steps, cuts, CHAIN_KEY, F.col("peak")).filter(
        "entered < cut"
    )
    outermost = checkpoint_and_count(
        enclosing.groupBy("peak").agg(
            F.expr("max(struct(cut, round, node)) AS cluster")
        )
    )
    labelled = join_lookup(members, outermost, ["peak"], F.col("point"), "left")
    return labelled.selectExpr(
        "point", "weight", "IF(level < cluster.cut, cluster, NULL) AS cluster"
    )


def _value_for_graph_sql(values: Sequence[float], node: str) -> str:
    """Return a SQL expression that indexes `values` by the node's graph."""
    return f"array({', '.join(map(sql_double, values))})[int({graph_index_sql(node, len(values))})]"


def _build_merge_events(
    members: DataFrame, paths: Counted, min_sizes: Sequence[int]
) -> Counted:
    """Aggregate the merged `weight` and `large` component count per chain and level. The last event has the `parent`."""
    points = join_lookup(members, paths, ["peak"], F.col("point"))
    points = points.selectExpr(
        "*", "size(filter(path.end, end -> end <= level)) AS missed"
    )
    weights = points.groupBy("peak", "missed").agg(F.expr("sum(weight) AS weight"))
    weights = join_lookup(weights, paths, ["peak"], F.col("missed")).selectExpr(
        "*", "posexplode(path) AS (place, chain)"
    )
    weights = weights.filter("place BETWEEN missed AND size(path) - 2")
    components = weights.groupBy("chain", F.expr("path[place + 1] AS above")).agg(
        F.expr("sum(weight) AS weight")
    )
    min_size = _value_for_graph_sql(min_sizes, "chain.node")
    end_events = components.selectExpr(
        f"""stack(2, chain, chain.end, 0L, 0, above, above, chain.end, weight, int(weight >= {min_size}), NULL)
            AS (chain, level, weight, large, parent)"""
    )
    raw_events = end_events.union(
        points.selectExpr("path[missed]", "level", "weight", "0", "NULL")
    )
    events = raw_events.groupBy("chain.round", "chain.node", "level").agg(
        F.expr("sum(weight) AS weight"),
        F.expr("sum(large) AS large"),
        F.expr(
            "struct(max(parent.round) AS round, max(parent.node) AS node) AS parent"
        ),
    )
    return checkpoint_and_count(
        events.withColumn("mass", F.try_divide("weight", "level"))
    )


def _spans(events: Counted, min_sizes: Sequence[int], task_rows: int) -> Counted:
    """Split chains into spans from `level` to `top`. Root spans are excluded because a root is not a cluster.

    `continues` is true if a span starts where a single large component merges into a chain below the minimum size.
    """
    totals = with_earlier(
        events, CHAIN_KEY, ["level"], {"weight": F.sum, "mass": F.sum}, task_rows
    ).fillna(0)
    min_size = _value_for_graph_sql(min_sizes, "node")
    graph_index = F.expr(graph_index_sql("node", len(min_sizes)))
    was_large = f"weight_before >= {min_size}"
    is_end = "parent.node IS NOT NULL"
    bounds = totals.filter(
        f"IF({was_large}, large > 0 OR {is_end}, weight_before + weight >= {min_size})"
    )
    # Stability is the drop in potential from a span's start to its top. It is infinite given enough duplicate points.
    potential = (
        "IF(level = 0, double('inf'), weight_before / level - mass_before) AS potential"
    )
    bound = (
        f"struct(level, {potential}, large + int({was_large}) AS large_pieces) AS bound"
    )
    bounds = checkpoint_and_compact(
        bounds.selectExpr(*CHAIN_KEY, "level", "parent", bound)
    )
    last_merges = dict(
        bounds.rows.filter("bound.large_pieces > 1")
        .groupBy(graph_index)
        .max("level")
        .collect()
    )
    last_merge = _value_for_graph_sql(
        [last_merges.get(i, 0) for i in range(len(min_sizes))], "node"
    )
    spans = with_earlier(
        bounds, CHAIN_KEY, ["level"], {"bound": F.max}, task_rows
    ).selectExpr(
        *CHAIN_KEY,
        "bound_before.level",
        "level AS top",
        "greatest(bound_before.potential - bound.potential, 0) AS stability",
        "bound_before.large_pieces = 1 AS continues",
        "parent",
    )
    return checkpoint_and_compact(spans.filter(f"level < {last_merge}"))


def _evaluate_round(
    round_number: int, spans: Counted, previous_selections: DataFrame, task_rows: int
) -> DataFrame:
    """Return the `SELECTION_SCHEMA` rows for the chains of one round, given the rows of all previous rounds."""
    children = previous_selections.selectExpr(
        "parent.*", "end AS level", "node AS child", "best", "slack"
    )
    rows = Counted(
        spans.rows.unionByName(children, allowMissingColumns=True).filter(
            f"round = {round_number}"
        ),
        spans.size,
    )
    totals = with_earlier(
        rows,
        CHAIN_KEY,
        ["level", "top", "child"],
        {"best": F.sum, "slack": F.sum},
        task_rows,
    )
    gain = "stability - coalesce(IF(continues, slack_before, best_before), 0) AS gain"
    chain_gains = (
        totals.filter("top IS NOT NULL")
        .selectExpr("*", gain)
        .groupBy(CHAIN_KEY)
        .agg(
            F.expr("max(struct(gain, top)) AS winner"),
            F.expr("max(struct(top, gain, best_before, parent)) AS last"),
        )
    )
    return chain_gains.selectExpr(
        *CHAIN_KEY,
        "IF(winner.gain >= 0, winner.top, NULL) AS cut",
        "last.top AS end",
        "last.parent",
        "coalesce(last.best_before, 0) + greatest(winner.gain, 0) AS best",
        "nanvl(greatest(winner.gain, 0) - last.gain, 0) AS slack",
    )

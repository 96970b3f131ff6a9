"""Exact DBSCAN (Ester et al., 1996) using grid joins, avoiding pairwise comparisons in dense regions.

A cell's diagonal is just under `eps`, so all points in a cell are neighbours (Gan and Tao, 2015). As a result:

- a cell with at least `min_samples` points is all core, so only points in sparse cells need neighbour counts;
- the core points of a cell share a cluster, so clusters are connected components of a graph of cells;
- one representative point per cell finds most edges of that graph. Only cell pairs that are within `eps`
  but still in different components need a finer check.

The distinct points are only scanned. Shuffles are limited to cells and the points of sparse cells, so
denser data needs proportionally fewer comparisons. Multiple parameter settings share every step.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wherewhen.clustering.components import connected_components, with_component
from wherewhen.clustering.distinct import NOISE, DistinctPoints
from wherewhen.clustering.grid import BOX, POINT, CellGrid
from wherewhen.functions.basics import collection_literal
from wherewhen.operators.joins import join_with_key_counts
from wherewhen.operators.ordering import POSITION, number_rows
from wherewhen.runtime import Counted, pin, checkpoint_and_count

# Each refinement splits a box into ZOOM parts per axis, or into single points if it has at most FEW_POINTS.
ZOOM, FEW_POINTS = 4, 64


class DbscanParams(NamedTuple):
    """DBSCAN parameters. A core point has at least `min_samples` points within `eps`, including itself."""

    eps: float
    min_samples: int


def dbscan(
    distinct: DistinctPoints, eps: float = 0.3, min_samples: int = 10
) -> DataFrame:
    """Add `is_core` and `cluster` to every row.

    Clusters are numbered from 0 in order of their lowest core `row_id`. A non-core point is assigned to the
    lowest-numbered cluster with a core point within `eps`, or labelled as noise if there is none.
    """
    grid = CellGrid(distinct.features)
    core, boxes, non_core = _split_core_points(
        grid, distinct.points, [DbscanParams(eps, min_samples)]
    )
    cells = _cluster_core_cells(grid, core, boxes)
    cluster_ids = number_rows(
        cells.rows.groupBy("component").agg(F.min("first").alias("lowest")), "lowest"
    )
    cells = cells.with_rows(
        pin(
            cells.rows.join(cluster_ids.lookup(), "component").withColumnRenamed(
                POSITION, "cluster"
            )
        )
    )
    core_neighbours = grid.points_in_reach(
        non_core.rows, core, cells, "setting", "cluster"
    )
    border = core_neighbours.groupBy("point").agg(F.expr("min(cluster) AS joins"))
    non_core = non_core.with_rows(
        pin(non_core.rows.join(border, "point", "left").fillna(NOISE, "joins"))
    )

    points = grid.with_cell(distinct.points.withColumn("eps", F.lit(float(eps))))
    cell_clusters = cells.with_rows(cells.rows.select("cell", "size", "cluster"))
    points = join_with_key_counts(
        points, cell_clusters, ["cell"], "size", F.col("point"), "left"
    )
    points = points.join(non_core.lookup("point", "joins"), "point", "left")
    label_exprs = "joins IS NULL AS is_core", "coalesce(joins, cluster) AS cluster"
    return distinct.to_rows(points.selectExpr(*distinct.features, *label_exprs))


def dbscan_sweep(
    distinct: DistinctPoints, settings: Sequence[DbscanParams]
) -> DataFrame:
    """Return the cluster, core point and noise counts for each `setting`, numbered from 1."""
    grid = CellGrid(distinct.features)
    core, boxes, non_core = _split_core_points(grid, distinct.points, settings)
    cells = _cluster_core_cells(grid, core, boxes)
    border = (
        grid.points_in_reach(non_core.rows, core, cells, "setting")
        .select("setting", "point")
        .distinct()
    )
    non_core_stats = non_core.rows.join(
        border.withColumn("is_border", F.lit(True)), ["setting", "point"], "left"
    )
    non_core_stats = non_core_stats.selectExpr(
        "setting",
        "weight",
        "0 AS root",
        "0 AS core",
        "IF(is_border, 0, weight) AS noise",
    )
    core_stats = cells.rows.selectExpr(
        "setting",
        "weight",
        "int(node = component) AS root",
        "weight AS core",
        "0 AS noise",
    )
    totals = (
        core_stats.union(non_core_stats)
        .groupBy("setting")
        .agg(
            F.expr("sum(root) AS n_clusters"),
            F.expr("sum(core) AS n_core"),
            F.expr("sum(noise) AS n_noise"),
            F.expr("bround(100 * sum(noise) / sum(weight), 1) AS noise_pct"),
        )
    )
    return _join_params(totals, settings, on="setting").select(
        "setting", *DbscanParams._fields, *totals.columns[1:]
    )


def _split_core_points(
    grid: CellGrid, points: DataFrame, settings: Sequence[DbscanParams]
) -> tuple[DataFrame, DataFrame, Counted]:
    """Return, per `setting`, the core points with their `cell`, their bounding box per cell, and the non-core points.

    Cells fully within `eps` of a point give a lower bound on its neighbour count, and cells at least partly
    within `eps` give an upper bound. Exact counts are computed only if a threshold lies between the bounds.
    """
    if any(eps <= 0 or min_samples < 1 for eps, min_samples in settings):
        raise ValueError("eps and min_samples must be positive")
    radii, thresholds = (sorted(set(values)) for values in zip(*settings))
    points = grid.with_cell(
        points.withColumn("eps", F.explode(collection_literal(radii, "array<double>")))
    )
    cells = checkpoint_and_count(grid.boxes(points, "eps", "cell"))

    sparse_cells = cells.lookup("eps", "cell", "weight").filter(
        f"weight < {thresholds[-1]}"
    )
    sparse_points = pin(points.join(sparse_cells, ["eps", "cell"], "left_semi"))
    neighbour_cells = grid.cells_in_reach(sparse_points, POINT, cells, "eps")
    bounds = neighbour_cells.groupBy("eps", "point", "weight", *grid.features).agg(
        F.expr(
            f"sum(IF({grid.wholly_in_reach(POINT, BOX.inside('other'))}, other.weight, 0)) AS surely"
        ),
        F.expr("sum(other.weight) AS possibly"),
    )
    bounds = pin(bounds.filter(f"surely < {thresholds[-1]}"))
    ambiguous = bounds.filter(
        " OR ".join(
            f"{threshold} BETWEEN surely + 1 AND possibly" for threshold in thresholds
        )
    )
    exact_counts = (
        grid.points_in_reach(ambiguous, points, cells, "eps")
        .groupBy("eps", "point")
        .sum("copies")
    )
    neighbour_counts = bounds.join(
        exact_counts.toDF("eps", "point", "exactly"), ["eps", "point"], "left"
    )

    non_core = _join_params(neighbour_counts, settings, on="eps").filter(
        "coalesce(exactly, surely) < min_samples"
    )
    non_core = checkpoint_and_count(
        non_core.select("setting", "eps", "point", "weight", *grid.features)
    )

    def filter_core_points(df: DataFrame) -> DataFrame:
        join_keys = ["setting", "point"]
        return _join_params(df, settings, on="eps").join(
            non_core.lookup(*join_keys), join_keys, "left_anti"
        )

    # Dense cells contain only core points, so their bounding boxes can be reused.
    dense_cells = _join_params(
        cells.rows.filter(f"weight >= {thresholds[-1]}"), settings, on="eps"
    ).drop("min_samples")
    return (
        filter_core_points(points),
        grid.boxes(
            filter_core_points(sparse_points), "setting", "eps", "cell"
        ).unionByName(dense_cells),
        non_core,
    )


def _cluster_core_cells(grid: CellGrid, core: DataFrame, boxes: DataFrame) -> Counted:
    """Assign a `node` id and a connected `component` to each core cell in `boxes`."""
    cells = checkpoint_and_count(
        boxes.repartition("setting", "eps", "cell").withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    neighbour_cells = grid.cells_in_reach(cells.rows, BOX, cells, "setting").filter(
        "node < other.node"
    )
    linked_sql = grid.wholly_in_reach(POINT, POINT.inside("other"))
    pairs = pin(
        neighbour_cells.selectExpr(
            "eps", "node AS a", "other.node AS b", f"{linked_sql} AS linked"
        )
    )
    components = connected_components(pairs.filter("linked").select("a", "b"))

    candidates = with_component(pairs.filter("NOT linked"), "a", "ours", components)
    candidates = with_component(candidates, "b", "theirs", components).filter(
        "ours != theirs"
    )
    candidates = checkpoint_and_count(
        candidates.selectExpr("eps", "ours", "theirs", "array(a) AS a", "array(b) AS b")
    )
    if candidates.size:
        cell_points = core.join(
            cells.lookup("setting", "cell", "node", "size"), ["setting", "cell"]
        )
        links = _verify_candidate_pairs(
            grid, candidates, cell_points.withColumn("box", F.array("node"))
        )
        components = connected_components(components.rows.union(links))
    return cells.with_rows(with_component(cells.rows, "node", "component", components))


def _verify_candidate_pairs(
    grid: CellGrid, pairs: Counted, points: DataFrame
) -> DataFrame:
    """Return the component pairs (`ours`, `theirs`) whose boxes `a` and `b` contain points within `eps` of each other.

    Each point carries its `box` and that box's `size`. Boxes are subdivided iteratively. Sub-box pairs more
    than `eps` apart are pruned, and a component pair is resolved as soon as one link is found.
    """
    links = []
    while pairs.size:
        sub_box_sql = f"array(box[0]) || IF(size <= {FEW_POINTS}, array(point), {grid.cell(ZOOM ** (len(links) + 1))})"
        points = points.join(
            pairs.lookup().selectExpr("explode(array(a, b)) AS box"), "box", "left_semi"
        )
        points = pin(
            points.selectExpr(
                "eps",
                "point",
                "weight",
                *grid.features,
                "box AS parent",
                f"{sub_box_sql} AS box",
            )
        )
        sub_boxes = grid.boxes(points, "parent", "box")
        candidates = (
            pairs.rows.join(
                sub_boxes.selectExpr("parent AS a", "struct(*) AS one"), "a"
            )
            .join(sub_boxes.selectExpr("parent AS b", "struct(*) AS other"), "b")
            .filter(grid.partly_in_reach(BOX.inside("one"), BOX.inside("other")))
        )
        linked_sql = grid.wholly_in_reach(POINT.inside("one"), POINT.inside("other"))
        candidates = pin(
            candidates.selectExpr(
                "eps",
                "ours",
                "theirs",
                "one.box AS a",
                "other.box AS b",
                f"{linked_sql} AS linked",
            )
        )
        links.append(candidates.filter("linked").select("ours", "theirs").distinct())
        pairs = checkpoint_and_count(
            candidates.join(links[-1], ["ours", "theirs"], "left_anti").drop("linked")
        )
        points = points.join(sub_boxes.select("box", "size"), "box")
    return reduce(DataFrame.union, links)


def _join_params(df: DataFrame, settings: Sequence[DbscanParams], on: str) -> DataFrame:
    """Join each row to every setting that matches on the column `on`, adding the setting's other columns."""
    records = [
        {"setting": setting_id, **setting._asdict()}
        for setting_id, setting in enumerate(settings, 1)
    ]
    keys = sorted({record[on] for record in records})
    column_types = {"setting": "int", "eps": "double", "min_samples": "int"}
    fields_ddl = ", ".join(
        f"{name}: {data_type}" for name, data_type in column_types.items() if name != on
    )
    records_by_key = [
        [record for record in records if record[on] == key] for key in keys
    ]
    lookup_array = collection_literal(
        records_by_key, f"array<array<struct<{fields_ddl}>>>"
    )
    key_position = F.array_position(
        collection_literal(keys, f"array<{column_types[on]}>"), F.col(on)
    ).cast("int")
    return df.select("*", F.inline(F.element_at(lookup_array, key_position)))

"""Heatmap aggregation on square and hexagonal grids.

Points are pre-aggregated by cell before the shuffle. All later steps operate on cells, whose
count depends on the area and grid step rather than the number of incidents.

Density shows where reports and people are concentrated. It does not measure individual risk.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wherewhen.functions.basics import lookup_value
from wherewhen.functions.geo import (
    HexLattice,
    grid_degrees,
    grid_index,
    nearest_hexagon,
)
from wherewhen.settings import CITY_BOX, BoundingBox

CELL_COLUMNS = ("cell_y", "cell_x", "cell_lat", "cell_lon", "n", "weight")


class GridConfig(NamedTuple):
    """Grid spacing in degrees, minimum row count for a cell to be shown, and maximum cells shown per frame."""

    step: float = 0.0025
    min_count: int = 1
    top: int | None = None


def with_cells(points_df: DataFrame, step: float | Column) -> DataFrame:
    """Add `cell_y` and `cell_x`, the indices of the grid node nearest to each point."""
    return points_df.withColumns(
        {
            "cell_y": grid_index(F.col("lat"), step),
            "cell_x": grid_index(F.col("lon"), step),
        }
    )


def count_cells(
    points_df: DataFrame, step: float | Column, frame_columns: Sequence[str] = ()
) -> DataFrame:
    """Count points per frame and cell, as `n`."""
    return (
        with_cells(points_df, step)
        .groupBy(*frame_columns, "cell_y", "cell_x")
        .agg(F.expr("count(*) AS n"))
    )


def compute_cell_weights(
    cells_df: DataFrame, grid: GridConfig, frame_columns: Sequence[str] = ()
) -> DataFrame:
    """Filter cells by the grid's limits and normalize each count by the maximum in its frame."""
    filtered_df = cells_df.filter(F.col("n") >= grid.min_count)
    if grid.top is not None:
        filtered_df = densest_cells(filtered_df, grid.top, frame_columns)
    max_count = (
        F.max("n").over(Window.partitionBy(*frame_columns))
        if frame_columns
        else cells_df.selectExpr("max(n)").scalar()
    )
    return _to_heatmap_cells(filtered_df, grid.step, max_count, frame_columns)


def grid_density(
    points_df: DataFrame,
    grid: GridConfig = GridConfig(),
    frame_columns: Sequence[str] = (),
) -> DataFrame:
    """Compute weighted heatmap cells, with a separate map for each combination of values in `frame_columns`."""
    return compute_cell_weights(
        count_cells(points_df, grid.step, frame_columns), grid, frame_columns
    )


def densest_cells(
    cells_df: DataFrame, top: int | Column, frame_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the `top` cells by count in each frame. Ties are broken by ascending `cell_y`, then `cell_x`."""
    order_by = (F.desc("n"), "cell_y", "cell_x")
    if not frame_columns:
        return cells_df.orderBy(*order_by).limit(top)
    rank = F.row_number().over(Window.partitionBy(*frame_columns).orderBy(*order_by))
    return (
        cells_df.withColumn("_place", rank)
        .filter(F.col("_place") <= top)
        .drop("_place")
    )


def count_layer_cells(
    points_df: DataFrame,
    grids: Mapping[str, GridConfig],
    frame_exprs: Mapping[str, Column],
) -> DataFrame:
    """Return (layer, frame, cell_y, cell_x, n) for multiple layers in a single scan.

    `frame_exprs` maps each layer to an expression for a point's frame. A null frame excludes the point from that layer.
    """
    layer_structs = [
        F.struct(
            F.lit(layer).alias("layer"),
            frame_exprs[layer].alias("frame"),
            F.lit(grid.step).alias("step"),
        )
        for layer, grid in grids.items()
    ]
    exploded_df = points_df.select(
        "lat", "lon", F.inline(F.array(*layer_structs))
    ).filter("frame IS NOT NULL")
    return count_cells(exploded_df, F.col("step"), ("layer", "frame"))


def compute_layer_cell_weights(
    cells_df: DataFrame, grids: Mapping[str, GridConfig]
) -> DataFrame:
    """Like `compute_cell_weights`, but for all layers from `count_layer_cells`, each with its own grid config."""

    def get_layer_setting(name: str, value_type: str) -> Column:
        return lookup_value(
            F.col("layer"),
            {layer: getattr(grid, name) for layer, grid in grids.items()},
            value_type,
        )

    frame_columns = ("layer", "frame")
    top = F.coalesce(get_layer_setting("top", "double"), F.lit(float("inf")))
    filtered_df = densest_cells(
        cells_df.filter(F.col("n") >= get_layer_setting("min_count", "int")),
        top,
        frame_columns,
    )
    return _to_heatmap_cells(
        filtered_df,
        get_layer_setting("step", "double"),
        F.max("n").over(Window.partitionBy(*frame_columns)),
        frame_columns,
    )


def hotspot_overlap(cells_df: DataFrame, top: int = 100) -> DataFrame:
    """Compute the Jaccard similarity of the `top` densest cells for each pair of frames in a layer.

    Pairing is cheap because each frame is first aggregated to one row and a layer has only a few frames.
    """
    frames_df = (
        densest_cells(cells_df, top, ("layer", "frame"))
        .groupBy("layer", "frame")
        .agg(F.expr("collect_list(struct(cell_y, cell_x)) AS hot"))
    )
    following_window = "PARTITION BY layer ORDER BY frame ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING"
    paired_df = frames_df.selectExpr(
        "*", f"collect_list(struct(frame, hot)) OVER ({following_window}) AS others"
    )
    counts_df = paired_df.withColumn("other", F.explode("others")).selectExpr(
        "layer",
        "frame AS frame_a",
        "other.frame AS frame_b",
        "bigint(size(hot)) AS n_a",
        "bigint(size(other.hot)) AS n_b",
        "bigint(size(array_intersect(hot, other.hot))) AS n_shared",
    )
    return counts_df.selectExpr("*", "n_shared / (n_a + n_b - n_shared) AS overlap")


def hex_density(
    points_df: DataFrame, grid_size: int = 80, box: BoundingBox = CITY_BOX
) -> DataFrame:
    """Return (hex_x, hex_y, centre_lon, centre_lat, n) for each non-empty hexagon."""
    lattice = HexLattice.over(box, grid_size)
    positions_df = points_df.select(*lattice.position(F.col("lat"), F.col("lon"))).toDF(
        "u", "v"
    )
    hexagons_df = positions_df.select(
        nearest_hexagon(F.col("u"), F.col("v")).alias("hex")
    )
    counts_df = hexagons_df.groupBy("hex.hex_x", "hex.hex_y").count()
    lat, lon = lattice.centre(F.col("hex_x"), F.col("hex_y"))
    return counts_df.select("hex_x", "hex_y", lon, lat, "count").toDF(
        "hex_x", "hex_y", "centre_lon", "centre_lat", "n"
    )


def _to_heatmap_cells(
    cells_df: DataFrame,
    step: float | Column,
    max_count: Column,
    frame_columns: Sequence[str],
) -> DataFrame:
    lat = grid_degrees(F.col("cell_y"), step)
    lon = grid_degrees(F.col("cell_x"), step)
    return cells_df.select(
        *frame_columns, "cell_y", "cell_x", lat, lon, "n", F.col("n") / max_count
    ).toDF(*frame_columns, *CELL_COLUMNS)

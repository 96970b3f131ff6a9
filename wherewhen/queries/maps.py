"""Queries for map layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wherewhen.functions.clock import hour_label, period_label
from wherewhen.operators import density
from wherewhen.operators.classes import keep_top_classes
from wherewhen.operators.density import CELL_COLUMNS, grid_density
from wherewhen.operators.distributions import region_counts
from wherewhen.operators.excess import class_excess
from wherewhen.operators.views import exact_view, split_by_box
from wherewhen.plans.maps import (
    GRIDS,
    MAX_MAP_CLASSES,
    build_density_layers,
    sample_point_layer,
    run_maps,
)
from wherewhen.queries.incidents import exploratory_view, geo_view
from wherewhen.queries.inputs import (
    clean_rows,
    get_incidents_path,
    resolve_output_folder,
)


def density_map_layers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all map layers and return the weighted cells of the six density maps."""
    return run_maps(
        spark,
        get_incidents_path(data_dir),
        f"{resolve_output_folder(spark, out_dir)}/reports/maps",
    )


def city_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city-wide heat map of all geolocated incidents."""
    return grid_density(geo_view(spark, data_dir), GRIDS["city_density"])


def focus_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a high-resolution heat map of the focus area around the busiest avenue."""
    inside_df, _ = split_by_box(geo_view(spark, data_dir))
    return grid_density(inside_df, GRIDS["focus_density"])


def outside_focus_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heat map excluding the focus area, so that other hotspots are visible."""
    _, outside_df = split_by_box(geo_view(spark, data_dir))
    return grid_density(outside_df, GRIDS["outside_focus_density"])


def density_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one heat map frame per period of day, including imputed hours."""
    cells_df = grid_density(
        exploratory_view(spark, data_dir), GRIDS["density_by_period"], ["period"]
    )
    return cells_df.select(
        "period", period_label(F.col("period")).alias("label"), *CELL_COLUMNS
    )


def density_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one heat map frame per hour of day, using exact hours only."""
    cells_df = grid_density(
        exact_view(clean_rows(spark, data_dir)), GRIDS["density_by_hour"], ["hour"]
    )
    return cells_df.select(
        "hour", hour_label(F.col("hour")).alias("label"), *CELL_COLUMNS
    )


def density_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one heat map layer for each of the six most frequent classes."""
    grid = GRIDS["density_by_class"]
    cells_df = density.count_cells(
        geo_view(spark, data_dir).filter("category IS NOT NULL"),
        grid.step,
        ["category"],
    )
    return density.compute_cell_weights(
        keep_top_classes(cells_df, MAX_MAP_CLASSES, weight="n"),
        grid,
        ["category", "class_rank"],
    )


def class_excess_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each class's count with that expected from local report volume, per grid cell and period of day."""
    return class_excess(
        exploratory_view(spark, data_dir), GRIDS["density_by_period"].step
    )


def hex_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per cell on a hexagonal grid 80 cells wide."""
    return density.hex_density(exploratory_view(spark, data_dir))


def focus_region_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count geolocated incidents inside and outside the focus area."""
    return region_counts(geo_view(spark, data_dir))


def map_point_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible sample of 6,000 geolocated incidents for a point map."""
    return sample_point_layer(clean_rows(spark, data_dir))


def hotspot_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairwise Jaccard overlap of hotspots between top classes and between periods of day."""
    cells_df = build_density_layers(
        clean_rows(spark, data_dir), ["density_by_class", "density_by_period"]
    )
    return density.hotspot_overlap(cells_df).withColumn(
        "layer", F.expr("replace(layer, 'density_by_', '')")
    )

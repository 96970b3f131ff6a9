"""Build density map layers, both overall and broken down by time."""

import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wherewhen.functions.clock import hour_label, period_of
from wherewhen.functions.geo import in_box
from wherewhen.operators.classes import top_classes
from wherewhen.operators.density import (
    GridConfig,
    count_layer_cells,
    compute_layer_cell_weights,
)
from wherewhen.operators.distributions import region_counts
from wherewhen.operators.sampling import exact_sample
from wherewhen.operators.views import best_hour, geo_view, filter_valid_coordinates
from wherewhen.plans.inputs import resolve_clean_table
from wherewhen.runtime import pin, run_concurrently
from wherewhen.settings import FOCUS_BOX, SEED, BoundingBox
from wherewhen.sources.tables import write_table

log = logging.getLogger(__name__)

GRIDS = {
    "city_density": GridConfig(0.0025, min_count=2),
    "focus_density": GridConfig(0.0006),
    "outside_focus_density": GridConfig(0.0025, min_count=2),
    "density_by_class": GridConfig(0.003, min_count=2, top=3_500),
    "density_by_period": GridConfig(0.004, min_count=2, top=2_500),
    "density_by_hour": GridConfig(0.004, min_count=2, top=2_200),
}

MAX_MAP_CLASSES = 6
MAP_SAMPLE_SIZE = 6_000


def build_density_layers(
    clean_df: DataFrame,
    layers: Iterable[str] = tuple(GRIDS),
    focus: BoundingBox = FOCUS_BOX,
) -> DataFrame:
    """Compute weighted grid cells per `layer` and `frame` for the given layers in a single scan."""
    grids = {layer: GRIDS[layer] for layer in layers}
    cells_df = pin(
        count_layer_cells(
            filter_valid_coordinates(clean_df), grids, _build_frame_columns(focus)
        )
    )
    is_class_layer = F.col("layer") == "density_by_class"
    top_classes_df = top_classes(
        cells_df.filter(is_class_layer).withColumnRenamed("frame", "category"),
        MAX_MAP_CLASSES,
        weight="n",
    )
    top_categories = [row.category for row in top_classes_df.collect()]
    return compute_layer_cell_weights(
        cells_df.filter(~is_class_layer | F.col("frame").isin(top_categories)), grids
    )


def sample_point_layer(
    clean_df: DataFrame, size: int = MAP_SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Return a sample of geolocated incidents that is small enough to plot as points."""
    return exact_sample(
        geo_view(clean_df).select("row_id", "lat", "lon", "category"), size, seed
    )


def run_maps(
    spark: SparkSession,
    source: str | DataFrame,
    maps_dir: str,
    focus: BoundingBox = FOCUS_BOX,
) -> DataFrame:
    """Write the six density layers, the point layer and the focus box counts, and return the density layers."""
    clean_df = resolve_clean_table(spark, source)
    layers_df, _, regions = run_concurrently(
        spark,
        [
            lambda: write_table(
                build_density_layers(clean_df, focus=focus),
                f"{maps_dir}/density",
                partition_by="layer",
            ),
            lambda: write_table(sample_point_layer(clean_df), f"{maps_dir}/points"),
            lambda: write_table(
                region_counts(geo_view(clean_df), focus), f"{maps_dir}/focus_regions"
            ).collect(),
        ],
    )
    for region in regions:
        log.info("Incidents %s the focus box: %s", region.region, f"{region.n:,}")
    return layers_df


def _build_frame_columns(focus: BoundingBox) -> dict[str, Column]:
    is_in_focus = in_box(F.col("lat"), F.col("lon"), focus)
    return {
        "city_density": F.lit("all"),
        "focus_density": F.when(is_in_focus, "all"),
        "outside_focus_density": F.when(~is_in_focus, "all"),
        "density_by_class": F.col("category"),
        "density_by_period": period_of(best_hour()),
        "density_by_hour": hour_label(F.col("hour")),
    }

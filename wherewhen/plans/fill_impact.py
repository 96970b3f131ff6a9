"""Impact of imputed coordinates on the density maps and the model.

Both are built at three cumulative fill levels: reports with their `own` coordinates, plus those imputed from the
`street`, plus those imputed from the `district`. Each map is compared with the `own` baseline. Each model is tested
on later reports with their own coordinates, since only those are known to be correct.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wherewhen.functions.basics import collection_literal
from wherewhen.functions.ranking import category_to_label
from wherewhen.models.classifier import Learner
from wherewhen.models.forest import RandomForest
from wherewhen.operators.classes import drop_rare_classes
from wherewhen.operators.cleaning import REQUIRED_COLUMNS, clean
from wherewhen.operators.density import GridConfig, densest_cells, grid_density
from wherewhen.operators.fill import SOURCE_COLUMNS
from wherewhen.operators.views import (
    MIN_CLASS_ROWS,
    filter_valid_coordinates,
    with_hour_features,
)
from wherewhen.plans.modelling import run_backtest
from wherewhen.plans.preparation import build_filled_reports
from wherewhen.runtime import create_local_dataframe, pin, run_concurrently
from wherewhen.settings import CITY_CODE, RECENT_YEAR
from wherewhen.sources.tables import write_table

# Levels are cumulative: each also includes the reports from the preceding levels.
FILL_LEVELS = ("own", "street", "district")
NUM_HOTSPOT_CELLS = 100
OUTPUTS = {"cells": "fill_impact/cells", "comparison": "fill_impact/comparison"}

REPORTED_METRICS = ("baseline_accuracy", "accuracy", "top_2_accuracy")
IMPACT_SCHEMA = f"""fill string, n_located bigint, map_shift double, hot_kept bigint, n_train bigint, n_test bigint,
    {", ".join(f"{name} double" for name in REPORTED_METRICS)}"""


def run_fill_impact(
    reports_by_layout: Mapping[str, DataFrame],
    reports_dir: str,
    first_test_year: int = RECENT_YEAR,
    learner: Learner = RandomForest(),
    city_code: int = CITY_CODE,
) -> DataFrame:
    """Write the `OUTPUTS` from the landed reports and return the comparison table, with one row per fill level.

    Rare classes are dropped once, before filtering by fill level, so all models share the same test set.
    A model's scores are null if there are no test rows or fewer than two training classes.
    """
    geo_valid_df = filter_valid_coordinates(
        clean(build_filled_reports(reports_by_layout, REQUIRED_COLUMNS, city_code))
    )
    required_level = F.greatest(
        *(category_to_label(F.col(source), FILL_LEVELS) for source in SOURCE_COLUMNS)
    ).alias("needs")
    incidents_df = pin(
        geo_valid_df.select(
            "row_id", "lat", "lon", "hour", "category", "year", required_level
        )
    )
    eligible_levels = F.slice(
        collection_literal(FILL_LEVELS, "array<string>"),
        F.col("needs") + 1,
        len(FILL_LEVELS),
    )
    cells_df = grid_density(
        incidents_df.withColumn("fill", F.explode(eligible_levels)),
        GridConfig(),
        ["fill"],
    )
    cells_df = write_table(cells_df, f"{reports_dir}/{OUTPUTS['cells']}")
    supervised_df = drop_rare_classes(
        with_hour_features(incidents_df.dropna(subset="hour")), MIN_CLASS_ROWS
    )
    is_train_year = F.col("year") < first_test_year

    def evaluate_fill_level(level: int, level_name: str) -> tuple:
        result = run_backtest(
            supervised_df.filter(is_train_year & (incidents_df.needs <= level)),
            test_df,
            learner,
        )
        map_metrics = compare_maps(
            cells_df.filter(F.col("fill") == level_name),
            cells_df.filter(F.col("fill") == FILL_LEVELS[0]),
        )
        return (
            level_name,
            *map_metrics,
            result.n_train,
            result.n_test,
            *map(result.scores.get, REPORTED_METRICS),
        )

    spark = incidents_df.sparkSession
    test_df = supervised_df.filter(~is_train_year & (incidents_df.needs == 0))
    records = run_concurrently(
        spark, [partial(evaluate_fill_level, *args) for args in enumerate(FILL_LEVELS)]
    )
    return write_table(
        create_local_dataframe(spark, records, IMPACT_SCHEMA).coalesce(1),
        f"{reports_dir}/{OUTPUTS['comparison']}",
    )


def compare_maps(
    cells_df: DataFrame, baseline_df: DataFrame, hot: int = NUM_HOTSPOT_CELLS
) -> tuple[int, float | None, int]:
    """Return a map's point count, its distance from the baseline map, and how many of the `hot` densest cells they share.

    The distance is the total variation distance: the fraction of points that would have to move for the
    two distributions to match. It is None if either map is empty.
    """
    join_keys = ["cell_y", "cell_x"]
    joined_df = (
        cells_df.selectExpr(*join_keys, "n AS ours")
        .join(baseline_df.selectExpr(*join_keys, "n AS theirs"), join_keys, "full")
        .fillna(0)
    )
    n_points, n_baseline = (
        total or 0 for total in joined_df.agg(F.sum("ours"), F.sum("theirs")).first()
    )
    if not (n_points and n_baseline):
        return n_points, None, 0
    distance = joined_df.agg(
        F.sum(F.abs(F.col("ours") / n_points - F.col("theirs") / n_baseline)) / 2
    ).first()[0]
    return (
        n_points,
        distance,
        densest_cells(cells_df, hot)
        .join(densest_cells(baseline_df, hot), join_keys, "left_semi")
        .count(),
    )

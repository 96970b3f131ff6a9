"""Filtered views of the clean table, used as analysis inputs.

The choice of view matters: imputed hours improve spatial coverage, but they add four artificial
peaks to any hourly count and must never be used for model training.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wherewhen.functions.basics import built_once, filter_without_pushdown
from wherewhen.functions.clock import hour_encodings, period_midpoint, period_of
from wherewhen.functions.geo import in_box
from wherewhen.operators.classes import drop_rare_classes
from wherewhen.runtime import pin
from wherewhen.settings import FOCUS_BOX, BoundingBox

MIN_CLASS_ROWS = 50

HOUR_FEATURES = ("hour_norm", "hour_sin", "hour_cos", "period")


def filter_valid_coordinates(clean: DataFrame) -> DataFrame:
    """Return the clean rows with valid coordinates."""
    return filter_without_pushdown(clean, F.col("geo_valid"))


def geo_view(clean: DataFrame) -> DataFrame:
    """Return all incidents with valid coordinates, whether or not their time is known."""
    return _select_existing_columns(
        filter_valid_coordinates(clean), "row_id", "lat", "lon", "category", "district"
    )


def exact_view(clean: DataFrame) -> DataFrame:
    """Return incidents of all classes that have valid coordinates and an exact hour."""
    features_df = with_hour_features(
        filter_without_pushdown(clean, F.expr("geo_valid AND has_exact_hour"))
    )
    return _select_existing_columns(
        features_df,
        "row_id",
        "lat",
        "lon",
        "hour",
        "minute",
        *HOUR_FEATURES,
        "category",
        "year",
        "occurred_at",
        "district"
    )


def supervised_view(
    clean: DataFrame, min_class_rows: int = MIN_CLASS_ROWS
) -> DataFrame:
    """Return the rows suitable for training: the exact view without the classes that are rare in that view."""
    return drop_rare_classes(exact_view(clean), min_class_rows)


def materialize_supervised_view(
    clean: DataFrame, *columns: str, min_class_rows: int = MIN_CLASS_ROWS
) -> DataFrame:
    """Materialize `row_id`, `category` and `columns` of the supervised view, for jobs that read it repeatedly."""
    return drop_rare_classes(
        pin(exact_view(clean).selectExpr("row_id", "category", *columns)),
        min_class_rows,
    )


def exploratory_view(
    clean: DataFrame, impute: bool = True, also: Sequence[str] = ()
) -> DataFrame:
    """Return incidents with valid coordinates and an exact or imputed hour.

    With `impute`, a missing hour is set to the midpoint of the reported period and flagged as
    `hour_imputed`. `also` lists additional columns to keep.
    """
    hour = best_hour() if impute else F.col("hour")
    with_hour_df = clean.withColumns(
        {"hour": hour, "hour_imputed": F.expr("NOT has_exact_hour")}
    )
    features_df = with_hour_features(
        filter_without_pushdown(with_hour_df, F.expr("geo_valid AND hour IS NOT NULL"))
    )
    return _select_existing_columns(
        features_df,
        "row_id",
        "lat",
        "lon",
        "hour",
        *HOUR_FEATURES,
        "category",
        "hour_imputed",
        "district",
        *also
    )


def split_by_box(
    points_df: DataFrame, box: BoundingBox = FOCUS_BOX
) -> tuple[DataFrame, DataFrame]:
    """Split points into those inside the bounding box (boundary included) and those outside it."""
    is_inside = in_box(F.col("lat"), F.col("lon"), box)
    return points_df.filter(is_inside), points_df.filter(~is_inside)


def with_hour_features(df: DataFrame) -> DataFrame:
    """Add the numeric encodings and the period of day derived from `hour`."""
    return df.withColumns(_hour_features())


@built_once
def best_hour() -> Column:
    """Return a clean row's exact hour, falling back to the midpoint of its reported period."""
    return F.coalesce("hour", period_midpoint(F.col("reported_period")))


@built_once
def _hour_features() -> dict[str, Column]:
    hour = F.col("hour")
    return {**hour_encodings(hour), "period": period_of(hour)}


def _select_existing_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Select whichever of `columns` and `count` exist, so views accept pruned or pre-aggregated clean tables."""
    return df.selectExpr(
        *[name for name in dict.fromkeys([*columns, "count"]) if name in df.columns]
    )

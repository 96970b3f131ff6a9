"""Parse the prepared table's string columns into typed columns and validity flags."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wherewhen.functions.basics import built_once
from wherewhen.functions.clock import hour_and_minute, parse_timestamp, reported_period
from wherewhen.functions.geo import in_box
from wherewhen.functions.numbers import parse_decimal
from wherewhen.functions.text import unify_dashes
from wherewhen.runtime import require_columns
from wherewhen.settings import CITY_BOX, BoundingBox

REQUIRED_COLUMNS = (
    "data_ocorrencia_bo",
    "hora_ocorrencia_bo",
    "descr_periodo",
    "latitude",
    "longitude",
    "natureza_apurada",
)
CLEAN_COLUMNS = (
    "lat",
    "lon",
    "geo_valid",
    "hour",
    "minute",
    "has_exact_hour",
    "reported_period",
    "category",
    "occurred_at",
    "year",
    "district",
)


def clean(prepared_df: DataFrame, city: BoundingBox = CITY_BOX) -> DataFrame:
    """Add typed columns to a batch or streaming DataFrame of prepared incidents.

    No rows are dropped: invalid values become null, and `geo_valid` and `has_exact_hour` flag
    usable coordinates and times. This is only a projection, so later filters can still be pushed down.
    """
    require_columns(prepared_df, REQUIRED_COLUMNS)
    district = (
        F.col("bairro")
        if "bairro" in prepared_df.columns
        else F.lit(None).cast("string")
    )
    source_columns = [
        f"`{name}`" for name in prepared_df.columns if name not in CLEAN_COLUMNS
    ]
    typed_df = prepared_df.withColumns(_parsed_columns()).withColumns(
        {**_derived_columns(city), "district": district}
    )
    return typed_df.selectExpr(*source_columns, *CLEAN_COLUMNS)


@built_once
def _parsed_columns() -> dict[str, Column]:
    hour, minute = hour_and_minute(F.col("hora_ocorrencia_bo"))
    return {
        "lat": parse_decimal(F.col("latitude")),
        "lon": parse_decimal(F.col("longitude")),
        "hour": hour,
        "minute": minute,
        "reported_period": reported_period(F.col("descr_periodo")),
        "category": unify_dashes(F.col("natureza_apurada")),
        "occurred_at": parse_timestamp(F.col("data_ocorrencia_bo")),
    }


@built_once
def _derived_columns(city: BoundingBox) -> dict[str, Column]:
    return {
        "geo_valid": in_box(F.col("lat"), F.col("lon"), city),
        "has_exact_hour": F.isnotnull("hour"),
        "year": F.year("occurred_at"),
    }

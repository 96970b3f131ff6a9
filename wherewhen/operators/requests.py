"""Parsing and validation of incoming phone menu requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wherewhen.functions.basics import built_once
from wherewhen.functions.clock import requested_hour
from wherewhen.functions.numbers import is_finite
from wherewhen.operators.views import with_hour_features
from wherewhen.runtime import require_columns


def validate_requests(
    requests_df: DataFrame, key: str | None = "request_id", strict: bool = False
) -> DataFrame:
    """Replace the `horario` string with the parsed `hour` and add a `status`: ok, bad_hour or bad_position.

    Redelivered requests are deduplicated on `key`. Coordinates outside the city are valid.
    With `strict`, an invalid hour fails the job. Supports batch and streaming DataFrames.
    """
    require_columns(requests_df, ["latitude", "longitude", "horario"])
    parsed_df = requests_df.withColumn("hour", _request_hour())
    if strict:
        parsed_df = parsed_df.filter(
            "assert_true(hour IS NOT NULL, concat('Bad hour: ', coalesce(horario, 'none'))) IS NULL"
        )
    parsed_df = parsed_df.drop("horario")
    return (parsed_df.dropDuplicates([key]) if key else parsed_df).withColumn(
        "status", _request_status()
    )


def with_features(validated_df: DataFrame) -> DataFrame:
    """Add the feature columns used for incidents to validated requests."""
    return with_hour_features(
        validated_df.withColumnsRenamed({"latitude": "lat", "longitude": "lon"})
    )


def accepted_requests(validated_df: DataFrame) -> DataFrame:
    """Return the requests that passed validation, with the feature columns needed for scoring."""
    return with_features(validated_df.filter("status = 'ok'"))


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the requests that failed validation and cannot be scored."""
    return validated_df.filter("status != 'ok'")


@built_once
def _request_hour() -> Column:
    return requested_hour(F.col("horario").cast("string"))


@built_once
def _request_status() -> Column:
    has_coordinates = is_finite(F.col("latitude")) & is_finite(F.col("longitude"))
    return (
        F.when(F.isnull("hour"), "bad_hour")
        .when(has_coordinates, "ok")
        .otherwise("bad_position")
    )

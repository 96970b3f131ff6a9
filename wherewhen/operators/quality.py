"""Data quality audits that measure issues in the published data and their impact on the analyses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wherewhen.functions.basics import filter_without_pushdown
from wherewhen.functions.clock import (
    normalize_clock,
    period_midpoint,
    period_of,
    reported_period,
)
from wherewhen.functions.geo import in_box, distance_metres
from wherewhen.functions.numbers import parse_decimal
from wherewhen.functions.text import fold_upper, unify_dashes
from wherewhen.operators.fill import (
    COORDINATES,
    DISTRICT,
    STREET,
    fill_coordinates,
    forward_fill,
)
from wherewhen.operators.ordering import POSITION, number_rows
from wherewhen.operators.preparation import select_city, standardize
from wherewhen.operators.views import best_hour
from wherewhen.runtime import Counted
from wherewhen.settings import CITY_BOX, CITY_CODE, MISSING_MARKER, BoundingBox

# Evaluated in order: each cleaned row gets the status of the first matching condition.
QUALITY_CONDITIONS = {
    "unparsed": "lat IS NULL OR lon IS NULL",
    "zero": "lat = 0 OR lon = 0",
    "outside": "NOT geo_valid",
    "exact": "has_exact_hour",
    "imputed": "hour IS NOT NULL",
    "no_time": "true",
}

# Condition a city report must meet to be counted at each preparation step.
FUNNEL_STEPS = {
    "n_city": "true",
    "n_own": "latitude_source = 'own' AND longitude_source = 'own'",
    "n_after_street": "latitude_source IN ('own', 'street') AND longitude_source IN ('own', 'street')",
    "n_prepared": "latitude IS NOT NULL AND longitude IS NOT NULL",
    "n_geo_valid": "geo_valid",
    "n_exact": "geo_valid AND hora_ocorrencia_bo IS NOT NULL",
}

# Error thresholds in metres: roughly one heatmap cell and one cell of a count-based model.
ERROR_LIMITS = (250, 2_000)


def audit_times(reports_df: DataFrame, strict: bool = False) -> DataFrame:
    """Add the normalized `clock`, its `status`, the `reported_period`, and whether the time and period agree.

    If `strict` is true, a malformed time fails the job.
    """
    raw_time = F.col("hora_ocorrencia_bo")
    is_missing = raw_time.isNull() | (raw_time == MISSING_MARKER)
    period = reported_period(F.col("descr_periodo"))
    parsed_df = reports_df.withColumns(
        {"clock": normalize_clock(raw_time), "reported_period": period}
    )
    if strict:
        error_message = F.concat(F.lit("Malformed time: "), raw_time)
        parsed_df = parsed_df.filter(
            F.assert_true(is_missing | F.isnotnull("clock"), error_message).isNull()
        )
    reported = F.col("reported_period")
    derived_period = period_of(F.expr("int(left(clock, 2))"))
    return parsed_df.withColumns(
        {
            "status": F.when(F.isnotnull("clock"), "valid")
            .when(is_missing, "missing")
            .otherwise("malformed"),
            "agrees": F.when(
                period_midpoint(reported).isNotNull(), reported == derived_period
            ),
        }
    )


def class_spellings(reports_df: DataFrame) -> DataFrame:
    """Return each raw class spelling with its normalized category, row count and share of that category."""
    spellings_df = (
        reports_df.selectExpr("natureza_apurada AS spelling")
        .dropna()
        .groupBy("spelling")
        .count()
    )
    normalized_df = spellings_df.withColumn("category", fold_upper(F.col("spelling")))
    cleaned_df = normalized_df.withColumn(
        "category", unify_dashes(F.nullif(F.col("category"), F.lit(MISSING_MARKER)))
    )
    share_sql = "count / sum(count) OVER (PARTITION BY category) AS share"
    return cleaned_df.selectExpr("spelling", "category", "count AS n", share_sql)


def preparation_funnel(
    reports_df: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str],
    code: int = CITY_CODE,
    city: BoundingBox = CITY_BOX,
) -> DataFrame:
    """Count the raw reports retained or recovered at each preparation step, grouped by the `by` columns."""
    keep_columns = list(dict.fromkeys([*order_by, *by]))
    city_df = select_city(reports_df, keep_columns, code).selectExpr(
        *keep_columns, "hora_ocorrencia_bo", STREET, DISTRICT, *COORDINATES
    )
    filled_df = fill_coordinates(number_rows(standardize(city_df), *order_by))
    parsed_df = filled_df.withColumns(
        {
            "lat": parse_decimal(F.col("latitude")),
            "lon": parse_decimal(F.col("longitude")),
        }
    )
    validated_df = parsed_df.withColumn(
        "geo_valid", in_box(F.col("lat"), F.col("lon"), city)
    )

    raw_flags_df = reports_df.selectExpr(
        *by, "true AS n_raw", *[f"false AS {step}" for step in FUNNEL_STEPS]
    )
    step_flags_df = validated_df.selectExpr(
        *by,
        "false AS n_raw",
        *[f"{condition} AS {step}" for step, condition in FUNNEL_STEPS.items()],
    )
    count_exprs = [
        F.expr(f"count_if({step}) AS {step}") for step in ("n_raw", *FUNNEL_STEPS)
    ]
    return raw_flags_df.unionByName(step_flags_df).groupBy(*by).agg(*count_exprs)


def estimate_fill_error(numbered: Counted, city: BoundingBox = CITY_BOX) -> DataFrame:
    """Estimate the distance error of forward-filled coordinates for each fill `source`.

    Each report's original coordinates are held out and compared with the values filled by street and by district.
    Only pairs inside the city are measured, since coordinates outside it are excluded from the analyses.
    """
    df, row_count = numbered.rows, numbered.size
    # Split each report into a row with masked coordinates, followed by a fill source row with the originals.
    exploded_df = df.selectExpr("*", "explode(array(0, 1)) AS lends").selectExpr(
        f"2 * {POSITION} + lends AS {POSITION}",
        "lends",
        STREET,
        DISTRICT,
        *[f"IF(lends = 1, {name}, NULL) AS {name}" for name in COORDINATES],
        *[f"IF(lends = 0, {name}, NULL) AS own_{name}" for name in COORDINATES],
    )
    by_street_df, by_district_df = (
        forward_fill(Counted(exploded_df, 2 * row_count), key, COORDINATES)
        .filter("lends = 0")
        .withColumn("source", F.lit(source))
        for source, key in (("street", STREET), ("district", DISTRICT))
    )
    coordinate_columns = ("latitude", "longitude", "own_latitude", "own_longitude")
    imputed_df = by_street_df.unionByName(by_district_df).withColumns(
        {name: parse_decimal(F.col(name)) for name in coordinate_columns}
    )
    lat, lon, actual_lat, actual_lon = map(F.col, coordinate_columns)
    in_city_df = filter_without_pushdown(
        imputed_df, in_box(lat, lon, city) & in_box(actual_lat, actual_lon, city)
    )
    return (
        in_city_df.withColumn(
            "metres", distance_metres(lat, lon, actual_lat, actual_lon)
        )
        .groupBy("source")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("avg(metres) AS mean_metres"),
            *[
                F.expr(f"avg(int(metres <= {limit})) AS within_{limit}_metres")
                for limit in ERROR_LIMITS
            ],
        )
    )


def data_quality(
    clean_df: DataFrame, by: Sequence[str] = ("district", "year")
) -> DataFrame:
    """For each group, count rows by coordinate and time quality status and compute the usable share."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {index}"
        for index, condition in enumerate(QUALITY_CONDITIONS.values())
    )
    status_df = clean_df.withColumn("hour", best_hour()).selectExpr(
        *by, f"CASE {when_clauses} END AS verdict"
    )
    count_exprs = [
        F.expr(f"count_if(verdict = {index}) AS n_{name}")
        for index, name in enumerate(QUALITY_CONDITIONS)
    ]
    totals_df = status_df.groupBy(*by).agg(F.expr("count(*) AS n"), *count_exprs)
    return totals_df.selectExpr("*", "(n_exact + n_imputed) / n AS usable_share")

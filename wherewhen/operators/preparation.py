"""Row-level transformations from the raw published reports to the prepared table."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wherewhen.functions.basics import built_once
from wherewhen.functions.clock import normalize_clock
from wherewhen.functions.numbers import parse_number, whole_or_zero
from wherewhen.functions.text import fold_upper, strip_house_number
from wherewhen.operators.fill import COORDINATES, SOURCE_COLUMNS
from wherewhen.runtime import require_columns
from wherewhen.settings import CITY_CODE, MISSING_MARKER, PREPARED_COLUMNS

# Unique key and sort key of the `union_layouts` output.
LAYOUT_KEY = ("layout", "row_id")
LAYOUT_ORDER = ("layout_no", "row_id")

NAME_COLUMNS = ("bairro", "logradouro", "natureza_apurada")

# Prepared columns that were also published under another name.
LEGACY_COLUMN_NAMES = {"descr_periodo": "desc_periodo"}


def union_layouts(layouts: Mapping[str, DataFrame]) -> DataFrame:
    """Union all layouts by column name, filling missing columns with null.

    Adds `layout`, the name of the source table, and `layout_no`, its index in the input order.
    """
    tagged_dfs = [
        df.select(F.lit(name).alias("layout"), F.lit(index).alias("layout_no"), "*")
        for index, (name, df) in enumerate(layouts.items())
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def is_city(code: int = CITY_CODE) -> Column:
    """Check whether a report belongs to the municipality. Codes are compared numerically: `3550308.0` matches `3550308`."""
    return parse_number(F.col("cod_ibge")) == code


def select_city(
    reports_df: DataFrame, keep_columns: Sequence[str], code: int = CITY_CODE
) -> DataFrame:
    """Filter reports to one municipality and select `keep_columns` plus the prepared columns."""
    require_columns(reports_df, ["cod_ibge", *keep_columns])

    def coalesce_aliases(name: str) -> str:
        available_columns = [
            alias
            for alias in (name, LEGACY_COLUMN_NAMES.get(name))
            if alias in reports_df.columns
        ]
        return f"string(coalesce({', '.join(available_columns) or 'NULL'})) AS {name}"

    return reports_df.filter(is_city(code)).selectExpr(
        *keep_columns, *map(coalesce_aliases, PREPARED_COLUMNS)
    )


def standardize(reports_df: DataFrame, unknown_name: str | None = None) -> DataFrame:
    """Normalize times, house numbers, districts, streets and classes, then replace the missing marker with null.

    Order matters: a street equal to the marker is truncated to `NUL` by normalization, so it is not nulled.
    Null districts, streets and classes stay null unless `unknown_name` is given. In that case, all
    unknown streets share one key, so their coordinates are forward filled from each other.
    """
    if unknown_name is not None:
        reports_df = reports_df.fillna(
            unknown_name, [name for name in NAME_COLUMNS if name in reports_df.columns]
        )
    standardized_df = reports_df.withColumns(
        {
            name: expr
            for name, expr in _standardized_columns().items()
            if name in reports_df.columns
        }
    )
    return standardized_df.selectExpr(
        *[
            (
                f"nullif({name}, '{MISSING_MARKER}') AS {name}"
                if name in PREPARED_COLUMNS and dtype == "string"
                else name
            )
            for name, dtype in standardized_df.dtypes
        ]
    )


def drop_missing_coordinates(filled_df: DataFrame) -> DataFrame:
    """Drop rows still missing a coordinate after filling, and remove the fill source columns."""
    return filled_df.dropna(subset=COORDINATES).drop(*SOURCE_COLUMNS)


@built_once
def _standardized_columns() -> dict[str, Column]:
    return {
        "hora_ocorrencia_bo": normalize_clock(F.col("hora_ocorrencia_bo")),
        "numero_logradouro": whole_or_zero(F.col("numero_logradouro")),
        "bairro": fold_upper(F.col("bairro")),
        "logradouro": strip_house_number(fold_upper(F.col("logradouro"))),
        "natureza_apurada": fold_upper(F.col("natureza_apurada")),
    }

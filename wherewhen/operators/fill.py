"""Forward fill of missing values that tolerates heavily skewed keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wherewhen.operators.ordering import POSITION
from wherewhen.runtime import Counted, pin

STREET, DISTRICT = "logradouro", "bairro"
COORDINATES = ("latitude", "longitude")
SOURCE_COLUMNS = tuple(f"{name}_source" for name in COORDINATES)

# Schema of the last known coordinates. Street rows have a null district, and vice versa.
KNOWN_SCHEMA = f"{STREET} string, {DISTRICT} string, latitude string, longitude string"

SMALLEST_BLOCK = 200_000


def forward_fill(
    numbered: Counted,
    key: str,
    columns: Sequence[str],
    block_rows: int | None = None,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Replace nulls with the last non-null value for the same key, independently for each column.

    Rows with a null key are neither filled nor used as a source. Positions are split into blocks and each
    key is filled per block, so a window partition holds at most `block_rows` input rows. A second window,
    over one row per key and block, seeds each block with the last values from the preceding blocks.
    A block size near the square root of the row count keeps both windows small.
    Rows with the same position, as produced by `assign_range_offsets`, are ordered by the `ties` columns.
    """
    df, row_count = numbered.rows, numbered.size
    block_rows = block_rows or _choose_block_size(row_count)
    blocks_df = df.selectExpr(
        "*", f"{POSITION} div {block_rows} AS _block", "true AS _is_row"
    )
    if row_count > block_rows:
        blocks_df = blocks_df.unionByName(
            _carry_forward_across_blocks(blocks_df, key, columns, ties),
            allowMissingColumns=True,
        )
    order_by = ", ".join([f"{POSITION} NULLS FIRST", *ties])
    block_window = (
        f"PARTITION BY {key}, _block ORDER BY {order_by} ROWS UNBOUNDED PRECEDING"
    )
    fill_exprs = {
        name: F.expr(
            f"IF({key} IS NULL, {name}, last({name}, true) OVER ({block_window}))"
        )
        for name in columns
    }
    return blocks_df.withColumns(fill_exprs).filter("_is_row").drop("_block", "_is_row")


def fill_coordinates(
    numbered: Counted,
    last_known_df: DataFrame | None = None,
    block_rows: int | None = None,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Forward fill missing coordinates by street, then by district.

    Values filled by street also feed the district fill. Adds `latitude_source` and `longitude_source`:
    own, street, district or none. `last_known_df` seeds the fill with coordinates from earlier rows.

    Complete rows are only fill sources, so just their keys and coordinates go through the two shuffles. The same
    applies in the second shuffle to rows completed by the street fill, and rows with a null district skip it.
    """
    df, row_count = numbered.rows, numbered.size
    required_columns = (POSITION, *ties, STREET, DISTRICT, *COORDINATES)
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in COORDINATES)
    projected_df = df.selectExpr(
        *required_columns, f"IF({is_complete}, NULL, struct(*)) AS _borrower"
    )
    if last_known_df is not None:
        projected_df = projected_df.unionByName(
            last_known_df.withColumn(POSITION, F.lit(-1)), allowMissingColumns=True
        )

    by_street_df = forward_fill(
        Counted(projected_df, row_count), STREET, COORDINATES, block_rows, ties
    )
    by_street_df = by_street_df.selectExpr(
        "*", *[f"{name} IS NOT NULL AS _{name}_by_street" for name in COORDINATES]
    )
    by_street_df = pin(by_street_df.drop(STREET))
    street_only_df = by_street_df.filter(f"({is_complete}) OR {DISTRICT} IS NULL")

    district_input_df = by_street_df.filter(f"{DISTRICT} IS NOT NULL")
    district_input_df = district_input_df.withColumn(
        "_borrower", F.expr(f"IF({is_complete}, NULL, _borrower)")
    )
    by_district_df = forward_fill(
        Counted(district_input_df, row_count), DISTRICT, COORDINATES, block_rows, ties
    )

    imputed_df = (
        street_only_df.unionByName(by_district_df)
        .filter("_borrower IS NOT NULL")
        .selectExpr(
            *[
                name if name in street_only_df.columns else f"_borrower.`{name}`"
                for name in df.columns
            ],
            *[
                f"""CASE WHEN _borrower.{name} IS NOT NULL THEN 'own' WHEN _{name}_by_street THEN 'street'
                     WHEN {name} IS NOT NULL THEN 'district' ELSE 'none' END AS {source}"""
                for name, source in zip(COORDINATES, SOURCE_COLUMNS)
            ],
        )
    )
    return (
        df.filter(is_complete)
        .selectExpr("*", *[f"'own' AS {source}" for source in SOURCE_COLUMNS])
        .unionByName(imputed_df)
    )


def last_known_coordinates(filled_df: DataFrame) -> DataFrame:
    """Return the last coordinates per street and per district in `fill_coordinates` output, to seed later fills."""
    original_coordinates = ", ".join(
        f"IF({source} = 'own', {name}, NULL)"
        for name, source in zip(COORDINATES, SOURCE_COLUMNS)
    )
    candidates_df = filled_df.selectExpr(
        POSITION,
        f"""stack(2, {STREET}, NULL, {original_coordinates}, NULL, {DISTRICT}, latitude, longitude)
            AS ({STREET}, {DISTRICT}, latitude, longitude)""",
    ).filter(
        f"coalesce({STREET}, {DISTRICT}) IS NOT NULL AND coalesce(latitude, longitude) IS NOT NULL"
    )
    return _last_values(candidates_df, [STREET, DISTRICT], COORDINATES)


def _choose_block_size(row_count: int) -> int:
    return max(SMALLEST_BLOCK, 4 * math.isqrt(row_count))


def _last_values(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], ties: Sequence[str] = ()
) -> DataFrame:
    sort_key = f"struct({POSITION}, {', '.join(ties)})" if ties else POSITION
    agg_exprs = [
        F.expr(f"max_by({name}, IF({name} IS NULL, NULL, {sort_key})) AS {name}")
        for name in columns
    ]
    return df.groupBy(*keys).agg(*agg_exprs)


def _carry_forward_across_blocks(
    blocks_df: DataFrame, key: str, columns: Sequence[str], ties: Sequence[str]
) -> DataFrame:
    preceding_window = f"PARTITION BY {key} ORDER BY _block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return _last_values(
        blocks_df.filter(f"{key} IS NOT NULL"), [key, "_block"], columns, ties
    ).selectExpr(
        key,
        "_block",
        *[
            f"last({name}, true) OVER ({preceding_window}) AS {name}"
            for name in columns
        ],
    )

"""Transform published reports into the prepared table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wherewhen.operators.fill import (
    COORDINATES,
    DISTRICT,
    SMALLEST_BLOCK,
    STREET,
    fill_coordinates,
)
from wherewhen.operators.ordering import (
    POSITION,
    sort_by_position,
    assign_range_offsets,
    number_rows,
    partition_length,
)
from wherewhen.operators.preparation import (
    LAYOUT_ORDER,
    drop_missing_coordinates,
    select_city,
    union_layouts,
    standardize,
)
from wherewhen.runtime import Counted, pin, checkpoint_and_count, compute_task_count
from wherewhen.settings import CITY_CODE, PREPARED_COLUMNS
from wherewhen.sources.csv_files import write_csv
from wherewhen.sources.files import require_destination
from wherewhen.sources.workbooks import read_sheets, read_workbook_files

SHEET_SORT_COLUMNS = ("file_name", "sheet_no", "row_no")
INPUT_COLUMNS = (*PREPARED_COLUMNS, "desc_periodo", "cod_ibge")

FEWEST_FILE_ROWS = 5_000
MOST_FILE_ROWS = 1_000_000


def prepare_workbook_folder(
    spark: SparkSession, pattern: str, destination: str, code: int = CITY_CODE
) -> DataFrame:
    """Prepare the XLSX files that match `pattern`."""
    return prepare_workbooks(read_workbook_files(spark, pattern), destination, code)


def prepare_workbooks(
    files_df: DataFrame, destination: str, code: int = CITY_CODE
) -> DataFrame:
    """Prepare a DataFrame of XLSX files, ordered by file name, sheet and row."""
    require_destination(files_df.sparkSession, destination)
    raw_df = read_sheets(files_df.sparkSession, files_df, INPUT_COLUMNS)
    return _prepare_and_write(
        select_city(raw_df, SHEET_SORT_COLUMNS, code), SHEET_SORT_COLUMNS, destination
    )


def prepare_reports(
    layouts: Mapping[str, DataFrame], destination: str, code: int = CITY_CODE
) -> DataFrame:
    """Prepare landed report tables, ordered by their position in `layouts` and then by `row_id`."""
    unioned_df = union_layouts(layouts)
    require_destination(unioned_df.sparkSession, destination)
    return _prepare_and_write(
        select_city(unioned_df, ("layout", *LAYOUT_ORDER), code),
        LAYOUT_ORDER,
        destination,
    ).drop("layout_no")


def build_filled_reports(
    layouts: Mapping[str, DataFrame],
    columns: Sequence[str] = PREPARED_COLUMNS,
    code: int = CITY_CODE,
) -> DataFrame:
    """Return the `prepare_reports` rows without writing them, with at least `columns` and each coordinate's source."""
    city_df = select_city(union_layouts(layouts), ("layout", *LAYOUT_ORDER), code)
    required_columns = dict.fromkeys(
        ["layout", *LAYOUT_ORDER, STREET, DISTRICT, *COORDINATES, *columns]
    )
    return fill_coordinates(
        number_rows(standardize(city_df.select(*required_columns)), *LAYOUT_ORDER)
    ).dropna(subset=COORDINATES)


def _prepare_and_write(
    city_df: DataFrame, sort_columns: Sequence[str], destination: str
) -> DataFrame:
    """Standardise, impute coordinates, and write the geolocated rows as CSV, indexed in input order.

    Full rows are sorted only once, after imputation. The sort is stable: ties on `sort_columns` keep their input order.
    """
    standardized_df, row_count, _ = checkpoint_and_count(
        standardize(city_df).withColumn("_arrival", F.monotonically_increasing_id())
    )
    sort_columns = (*sort_columns, "_arrival")
    n_files = compute_task_count(
        city_df.sparkSession, row_count, FEWEST_FILE_ROWS, MOST_FILE_ROWS
    )
    with_offsets_df = assign_range_offsets(
        standardized_df,
        sort_columns,
        [SMALLEST_BLOCK, partition_length(row_count, n_files)],
    )
    filled_df = fill_coordinates(Counted(with_offsets_df, row_count), ties=sort_columns)
    prepared_df = pin(
        drop_missing_coordinates(
            sort_by_position(filled_df, row_count, n_files, sort_columns)
        ).drop("_arrival")
    )
    write_csv(
        prepared_df.selectExpr(POSITION, *PREPARED_COLUMNS), destination, index=POSITION
    )
    return prepared_df.drop(POSITION)

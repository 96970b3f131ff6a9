"""Queries that read, prepare and audit the published reports."""

from pyspark.sql import DataFrame, SparkSession

from wherewhen.operators import distributions, fill, quality
from wherewhen.operators.cleaning import REQUIRED_COLUMNS, clean
from wherewhen.operators.ordering import number_rows
from wherewhen.operators.preparation import (
    LAYOUT_KEY,
    LAYOUT_ORDER,
    select_city,
    union_layouts,
    standardize,
)
from wherewhen.operators.views import exact_view
from wherewhen.plans import preparation
from wherewhen.plans.fill_impact import run_fill_impact
from wherewhen.queries.inputs import resolve_output_folder, read_report_layouts
from wherewhen.runtime import Counted, repartition_to_cores
from wherewhen.settings import REPORT_COLUMNS
from wherewhen.sources import workbooks
from wherewhen.sources.csv_files import read_prepared_csv, write_csv
from wherewhen.sources.tables import read_table

PREPARED_FILE = "prepared.csv.bz2"


def prepare_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert the published workbooks to the prepared CSV and return its records by file, sheet and row."""
    output_path = f"{resolve_output_folder(spark, out_dir)}/{PREPARED_FILE}"
    return preparation.prepare_workbooks(
        read_table(spark, data_dir, "workbooks"), output_path
    )


def prepare_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert the raw reports of both layouts to the prepared CSV and return its records."""
    output_path = f"{resolve_output_folder(spark, out_dir)}/{PREPARED_FILE}"
    return preparation.prepare_reports(
        read_report_layouts(spark, data_dir), output_path
    )


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the data sheets of all workbooks into one DataFrame of string values. Unreadable files are logged."""
    return workbooks.read_sheets(spark, read_table(spark, data_dir, "workbooks"))


def workbook_column_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile schema drift across workbooks, reporting each header's file count and completeness."""
    return workbooks.profile_headers(read_table(spark, data_dir, "workbooks"))


def union_report_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the reports of both layouts, keeping all columns and leaving values unchanged."""
    return union_layouts(read_report_layouts(spark, data_dir)).selectExpr(
        *LAYOUT_KEY, *REPORT_COLUMNS
    )


def select_city_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the reports to the city and select the columns used downstream."""
    return _load_city_reports(spark, data_dir).drop("layout_no")


def standardize_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the district, street and house number of each city report."""
    return standardize(
        _load_city_reports(spark, data_dir).select(
            *LAYOUT_KEY, "bairro", "logradouro", "numero_logradouro"
        )
    )


def standardize_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each city report's time and flag it if missing, malformed or inconsistent with the period."""
    audited_df = quality.audit_times(_load_city_reports(spark, data_dir))
    return audited_df.select(
        *LAYOUT_KEY, "clock", "status", "reported_period", "agrees"
    )


def class_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw spelling of a class to its normalized name."""
    return quality.class_spellings(_load_city_reports(spark, data_dir))


def fill_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing coordinates and return each city report's coordinates with their source."""
    imputed_df = fill.fill_coordinates(
        _load_numbered_addresses(spark, data_dir, "layout")
    )
    return imputed_df.select(*LAYOUT_KEY, *fill.COORDINATES, *fill.SOURCE_COLUMNS)


def coordinate_fill_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distance error of street-level and district-level coordinate imputation."""
    return quality.estimate_fill_error(_load_numbered_addresses(spark, data_dir))


def filled_coordinate_impact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Measure how street-only and street-plus-district imputation affect the city map and the random forest."""
    return run_fill_impact(
        read_report_layouts(spark, data_dir),
        f"{resolve_output_folder(spark, out_dir)}/reports",
    )


def preparation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows retained or recovered at each preparation step, by layout and publication year."""
    reports_df = union_layouts(read_report_layouts(spark, data_dir))
    return quality.preparation_funnel(
        reports_df, LAYOUT_ORDER, by=("layout", "ano_estatistica")
    )


def prepared_csv_roundtrip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the incidents as compressed CSV and read them back."""
    output_path = f"{resolve_output_folder(spark, out_dir)}/{PREPARED_FILE}"
    write_csv(
        repartition_to_cores(read_table(spark, data_dir, "incidents")),
        output_path,
        index="row_id",
    )
    return read_prepared_csv(spark, output_path)


def reports_to_hourly_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly distribution of the city's top classes end to end from the raw statewide reports."""
    prepared_df = preparation.build_filled_reports(
        read_report_layouts(spark, data_dir), REQUIRED_COLUMNS
    )
    return distributions.hourly_signature(exact_view(clean(prepared_df)))


def _load_city_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_city(
        union_layouts(read_report_layouts(spark, data_dir)), ("layout", *LAYOUT_ORDER)
    )


def _load_numbered_addresses(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> Counted:
    selected_columns = dict.fromkeys(
        [*LAYOUT_ORDER, fill.STREET, fill.DISTRICT, *fill.COORDINATES, *extra_columns]
    )
    standardized_df = standardize(
        _load_city_reports(spark, data_dir).selectExpr(*selected_columns)
    )
    return number_rows(standardized_df, *LAYOUT_ORDER)

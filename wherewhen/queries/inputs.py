"""Input table loaders and path helpers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from wherewhen.operators.cleaning import clean
from wherewhen.operators.requests import validate_requests
from wherewhen.runtime import make_temp_path
from wherewhen.settings import LAYOUTS
from wherewhen.sources.tables import read_table, get_table_path


def get_incidents_path(data_dir: str) -> str:
    """Return the path of the prepared incidents table."""
    return get_table_path(data_dir, "incidents")


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the incidents table."""
    return clean(read_table(spark, data_dir, "incidents"))


def read_report_layouts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the raw report tables, keyed by layout from oldest to newest."""
    return {
        layout: read_table(spark, data_dir, f"reports_{layout}") for layout in LAYOUTS
    }


def load_validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated menu requests with their hour and validation status."""
    return validate_requests(read_table(spark, data_dir, "menu_requests"))


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if provided, otherwise a new temporary path in the shared folder."""
    return out_dir or make_temp_path(spark, "output")

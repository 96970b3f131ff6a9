"""Read Parquet input tables from a data directory and write job outputs."""

from pyspark.sql import DataFrame, SparkSession

from wherewhen.settings import LAYOUTS, PREPARED_COLUMNS, REPORT_COLUMNS
from wherewhen.sources.csv_files import is_csv, read_prepared_csv
from wherewhen.sources.files import create_overwrite_writer, require_source

PREPARED_SCHEMA = "row_id bigint, " + ", ".join(
    f"{name} string" for name in PREPARED_COLUMNS
)
LAYOUT_SCHEMAS = {
    layout: "row_id bigint, "
    + ", ".join(
        f"{name} string" for name in REPORT_COLUMNS if name not in missing_columns
    )
    for layout, missing_columns in LAYOUTS.items()
}
WORKBOOK_SCHEMA = "file_name string, modified_at timestamp_ntz, content binary"
REQUEST_SCHEMA = "request_id bigint, received_at timestamp_ntz, latitude double, longitude double, horario string"


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in `data_dir`, which may be a single file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def read_prepared(
    spark: SparkSession, source: str, splittable: bool = False
) -> DataFrame:
    """Read the prepared table from Parquet or plain or bz2 CSV, based on the extension. See `read_prepared_csv`."""
    if is_csv(source):
        return read_prepared_csv(spark, source, splittable)
    require_source(spark, source)
    return spark.read.parquet(source)


def write_table(
    df: DataFrame, output_dir: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the Parquet table in `output_dir` and return a DataFrame that reads it back."""
    create_overwrite_writer(df, output_dir).parquet(
        output_dir, partitionBy=partition_by
    )
    written_df = df.sparkSession.read.schema(df.schema).parquet(output_dir)
    return written_df.select(*df.columns) if partition_by else written_df

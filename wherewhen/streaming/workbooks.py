"""Streaming ingestion of workbook rows into a landing table, with a ledger of processed files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wherewhen.runtime import cached
from wherewhen.settings import REPORT_COLUMNS
from wherewhen.sources.workbooks import (
    to_file_table,
    list_empty_workbooks,
    build_file_ledger,
    scan_workbooks,
    extract_sheet_rows,
)
from wherewhen.streaming.sinks import (
    UNLIMITED_FILE_AGE,
    AVAILABLE_NOW_TRIGGER,
    AppendTable,
    Trigger,
    start,
)

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def start_download_ingestion(
    spark: SparkSession,
    downloads_dir: str,
    job_dir: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    max_files_per_trigger: int = 1_000,
) -> StreamingQuery:
    """Start ingesting XLSX files moved into `downloads_dir`. Zero-byte files are recorded as unreadable."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_spark = batch_df.sparkSession
        known_unreadable_df = (
            get_ledger_table(job_dir)
            .read(batch_spark, batch_id - 1)
            .filter("status = 'unreadable'")
        )
        empty_files_df = to_file_table(
            list_empty_workbooks(batch_spark, f"{downloads_dir}/*.xlsx")
        )
        _ingest_batch(
            batch_df.unionByName(
                empty_files_df.join(known_unreadable_df, "file_name", "left_anti")
            ),
            batch_id,
            job_dir,
        )

    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    reader = reader.options(
        pathGlobFilter="*.xlsx",
        maxFilesPerTrigger=max_files_per_trigger,
        maxFileAge=UNLIMITED_FILE_AGE,
    )
    return start(
        to_file_table(reader.load(downloads_dir)).writeStream.foreachBatch(
            process_batch
        ),
        job_dir,
        trigger,
    )


def start_workbook_ingestion(
    files_df: DataFrame, job_dir: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Start a query that parses each file once. Unreadable files are recorded in the ledger without failing the query."""
    return start(
        files_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: _ingest_batch(batch_df, batch_id, job_dir)
        ),
        job_dir,
        trigger,
    )


def get_landing_table(job_dir: str) -> AppendTable:
    """Return the landing table, which holds the sheet rows of all readable files."""
    report_columns_ddl = ", ".join(f"{name} string" for name in REPORT_COLUMNS)
    return AppendTable(
        f"{job_dir}/landed",
        f"file_name string, sheet_no int, row_no int, {report_columns_ddl}",
    )


def get_ledger_table(job_dir: str) -> AppendTable:
    """Return the ledger table, which has one row per processed file."""
    count_columns_ddl = "n_sheets int, n_rows bigint, n_city_rows bigint"
    return AppendTable(
        f"{job_dir}/ledger",
        f"file_name string, modified_at timestamp_ntz, status string, {count_columns_ddl}",
    )


def _ingest_batch(files_df: DataFrame, batch_id: int, job_dir: str) -> None:
    with cached(scan_workbooks(files_df)) as scan_df:
        get_landing_table(job_dir).append(extract_sheet_rows(scan_df), batch_id)
        get_ledger_table(job_dir).append(build_file_ledger(scan_df), batch_id)

"""Load workbooks with inconsistent headers into a single table of string columns.

The input is a file table with `file_name`, `modified_at` and `content`. Each file is read once and
decoded without a shuffle, unless that would leave cores idle. A file that fails partway through parsing
contributes no rows.
"""

import logging
import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wherewhen.operators.preparation import is_city
from wherewhen.runtime import (
    estimate_size_bytes,
    create_local_dataframe,
    pin,
    checkpoint_and_count,
    require_columns,
)
from wherewhen.settings import CITY_CODE, NULL_TOKENS, REPORT_COLUMNS
from wherewhen.sources.files import list_empty_files, require_source
from wherewhen.sources.xlsx import PARSE_ERRORS, Workbook

log = logging.getLogger(__name__)

# The first sheet of a published workbook is a legend.
LEGEND_SHEETS = 1

# Every shard's task must receive and open the whole file, so set a minimum shard size and a maximum count.
SMALLEST_SHARE_BYTES, MOST_SHARES = 500_000, 16

# Maximum number of rows per output Arrow batch.
ROWS_PER_BATCH = 10_000

NULL_TOKEN_SET = frozenset(NULL_TOKENS)
MAX_FILES_IN_WARNING = 20


def read_workbook_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read the files matching a glob pattern. `file_name` is the path from the first wildcard segment onward."""
    require_source(spark, pattern)
    depth = 1 + re.sub(r"^[^*?\[{]*", "", pattern).count("/")
    binary_files_df = spark.read.format("binaryFile").load(pattern)
    return to_file_table(
        binary_files_df.unionByName(
            list_empty_workbooks(spark, pattern), allowMissingColumns=True
        ),
        depth,
    )


def list_empty_workbooks(spark: SparkSession, pattern: str) -> DataFrame:
    """Return a row for each matching zero-byte file, since Spark's `binaryFile` source skips them."""
    empty_files_df = create_local_dataframe(
        spark, list_empty_files(spark, pattern), "path string, modified bigint"
    )
    return empty_files_df.selectExpr(
        "path", "timestamp_millis(modified) AS modificationTime", "X'' AS content"
    )


def to_file_table(binary_files_df: DataFrame, depth: int = 1) -> DataFrame:
    """Convert `binaryFile` rows to a file table, using the last `depth` path segments as `file_name`."""
    return binary_files_df.selectExpr(
        f"substring_index(path, '/', {-depth}) AS file_name",
        "CAST(modificationTime AS timestamp_ntz) AS modified_at",
        "content",
    )


def read_sheets(
    spark: SparkSession,
    source: str | DataFrame,
    columns: Sequence[str] = REPORT_COLUMNS,
    skip_sheets: int = LEGEND_SHEETS,
) -> DataFrame:
    """Materialize a scan of a glob pattern or file table and return its sheet rows. Unreadable files are logged."""
    files = read_workbook_files(spark, source) if isinstance(source, str) else source
    scan_df = pin(scan_workbooks(files, columns, skip_sheets))
    log_unreadable_files(scan_df)
    return extract_sheet_rows(scan_df)


def scan_workbooks(
    files: DataFrame,
    columns: Sequence[str] = REPORT_COLUMNS,
    skip_sheets: int = LEGEND_SHEETS,
) -> DataFrame:
    """Decode every file into sheet rows plus one status record per shard.

    Use `extract_sheet_rows` for the data and `build_file_ledger` for the per-file status.

    Row 1 of each sheet is its header. Headers are matched to `columns` ignoring case and accents,
    with spaces replaced by underscores. If a header is duplicated, the leftmost column is used.
    """
    status_schema = "status string, n_sheets int, reason string"
    schema = f"{status_schema}, sheet_no int, row_no int, " + ", ".join(
        f"`{name}` string" for name in columns
    )
    null_row = (None,) * (2 + len(columns))

    def parse_records(workbook: Workbook) -> Iterator[tuple]:
        sheets = workbook.sheets[skip_sheets:]
        for sheet_no, sheet in enumerate(sheets, skip_sheets + 1):
            for row_no, values in _iter_projected_rows(workbook, sheet, columns):
                yield None, None, None, sheet_no, row_no, *values
        yield "loaded", len(sheets), None, *null_row

    return _decode_files(
        files,
        parse_records,
        schema,
        if_unreadable=lambda reason: ("unreadable", 0, reason, *null_row),
    )


def extract_sheet_rows(scan_df: DataFrame) -> DataFrame:
    """Return (file_name, sheet_no, row_no, cells...) for each non-empty sheet row of the readable files."""
    rows_df = scan_df.where("status IS NULL").drop(
        "modified_at", "status", "n_sheets", "reason"
    )
    return rows_df.join(
        checkpoint_and_count(_select_unreadable_files(scan_df).drop("reason")).lookup(),
        "file_name",
        "left_anti",
    )


def build_file_ledger(scan_df: DataFrame, code: int = CITY_CODE) -> DataFrame:
    """Return one row per file with its load status and its counts of sheets, rows and city rows."""
    totals_df = scan_df.groupBy("file_name", "modified_at").agg(
        F.expr("IF(any(status = 'unreadable'), 'unreadable', 'loaded') AS status"),
        F.expr("max(n_sheets) AS n_sheets"),
        F.expr("count(row_no) AS n_rows"),
        F.count_if(is_city(code)).alias("n_city_rows"),
    )
    return totals_df.withColumns(
        {
            name: F.expr(f"IF(status = 'loaded', {name}, 0)")
            for name in totals_df.columns[-3:]
        }
    )


def log_unreadable_files(scan_df: DataFrame) -> DataFrame:
    """Log up to `MAX_FILES_IN_WARNING` unreadable files, and return all of them with their `reason`."""
    unreadable_df = (
        _select_unreadable_files(scan_df)
        .groupBy("file_name")
        .agg(F.min("reason").alias("reason"))
    )
    if (
        first_rows := unreadable_df.orderBy("file_name")
        .limit(MAX_FILES_IN_WARNING + 1)
        .collect()
    ):
        reason_by_file = dict(first_rows[:MAX_FILES_IN_WARNING])
        suffix = " and more" if len(first_rows) > MAX_FILES_IN_WARNING else ""
        log.warning(
            "Skipped unreadable workbooks: %s%s", ", ".join(reason_by_file), suffix
        )
        for file_name, reason in reason_by_file.items():
            log.warning("%s: %s", file_name, reason)
    return unreadable_df


def profile_headers(files: DataFrame, skip_sheets: int = LEGEND_SHEETS) -> DataFrame:
    """For each raw header, count the files and sheets that contain it, and its non-null and numeric values."""

    def parse_records(workbook: Workbook) -> Iterator[tuple]:
        sheet_counts = Counter()
        value_counts = Counter()
        numeric_counts = Counter()
        for sheet in workbook.sheets[skip_sheets:]:
            headers = {}
            for row_no, cells in workbook.rows(sheet):
                if row_no == 1:
                    headers = {cell.column: cell.text for cell in cells}
                    sheet_counts.update(set(headers.values()))
                else:
                    non_null_cells = [
                        cell
                        for cell in cells
                        if cell.column in headers and cell.text not in NULL_TOKEN_SET
                    ]
                    value_counts.update(headers[cell.column] for cell in non_null_cells)
                    numeric_counts.update(
                        headers[cell.column] for cell in non_null_cells if cell.numeric
                    )
        # Every shard sees all of the file's headers, so only the first shard counts files and sheets.
        is_first_shard = int(workbook.share == 0)
        for header, count in sheet_counts.items():
            yield workbook.shares == 1, header, is_first_shard, is_first_shard * count, value_counts[
                header
            ], numeric_counts[
                header
            ]

    count_columns = ["n_files", "n_sheets", "n_values", "n_numeric"]
    schema = "is_whole boolean, header string, " + ", ".join(
        f"{name} bigint" for name in count_columns
    )
    agg_exprs = [F.expr(f"sum({name}) AS {name}") for name in count_columns]
    agg_exprs.insert(2, F.expr("min(first_file) AS first_file"))
    shard_stats_df = _decode_files(
        files, parse_records, schema, if_unreadable=lambda _: (False, None, 0, 0, 0, 0)
    )
    # Aggregate each multi-shard file separately first, so it can be excluded if any of its shards failed.
    shard_stats_df = shard_stats_df.selectExpr(
        "*", "file_name AS first_file", "IF(is_whole, NULL, file_name) AS apart"
    )
    subtotals_df = shard_stats_df.groupBy("apart", "header").agg(*agg_exprs)
    flagged_df = subtotals_df.selectExpr(
        "*", "every(header IS NOT NULL) OVER (PARTITION BY apart) AS readable"
    )
    return flagged_df.where("readable").groupBy("header").agg(*agg_exprs)


def column_name(header: str) -> str:
    """Normalize a header by lowercasing it, stripping accents and replacing spaces with underscores."""
    decomposed = unicodedata.normalize("NFKD", header.lower())
    return "".join(
        char for char in decomposed if not unicodedata.combining(char)
    ).replace(" ", "_")


def _select_unreadable_files(scan_df: DataFrame) -> DataFrame:
    return scan_df.where("status = 'unreadable'").select("file_name", "reason")


def _iter_projected_rows(
    workbook: Workbook, sheet: str, columns: Sequence[str]
) -> Iterator[tuple[int, list[str | None]]]:
    source_indexes = [None] * len(columns)
    for row_no, cells in workbook.rows(sheet):
        if row_no == 1:
            first_index_by_name = {
                column_name(cell.text): cell.column
                for cell in sorted(cells, reverse=True)
            }
            source_indexes = [first_index_by_name.get(name) for name in columns]
        elif values := {
            cell.column: cell.text for cell in cells if cell.text not in NULL_TOKEN_SET
        }:
            yield row_no, [values.get(index) for index in source_indexes]


def _decode_files(
    files: DataFrame,
    parse_records: Callable[[Workbook], Iterator[tuple]],
    schema: str,
    if_unreadable: Callable[[str], tuple],
) -> DataFrame:
    """Apply `parse_records` to each file shard, prefixing every record with the file name and modification time.

    On a parse error, the shard's output ends with the record returned by `if_unreadable`.
    """
    require_columns(files, ["file_name", "modified_at", "content"])
    output_schema = StructType.fromDDL(
        f"file_name string, modified_at timestamp_ntz, {schema}"
    )
    arrow_schema = to_arrow_schema(output_schema)

    def iter_decoded_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for file_name, modified_at, *workbook_args in zip(*batch.columns):
                file_metadata = file_name.as_py(), modified_at.as_py()
                try:
                    yield from (
                        (*file_metadata, *row)
                        for row in parse_records(
                            Workbook(*[arg.as_py() for arg in workbook_args])
                        )
                    )
                except PARSE_ERRORS as error:
                    log.warning("Cannot read %s: %r", file_metadata[0], error)
                    yield *file_metadata, *if_unreadable(repr(error))

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(iter_decoded_rows(batches), ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return _shard_files(files).mapInArrow(decode_partition, output_schema)


def _shard_files(files: DataFrame) -> DataFrame:
    """Return one row per file shard, with the shard index in `share` and the shard count in `shares`.

    Files are split and repartitioned only when the input has fewer partitions than cores. Each shard carries
    a full copy of its file, so the shard count is capped at the cores allocated to that file. The allocation is
    proportional to file size, but at least the cores per partition, since the total size may be overestimated.
    """
    num_cores = files.sparkSession.sparkContext.defaultParallelism
    files = files.selectExpr(
        "file_name", "CAST(modified_at AS timestamp_ntz)", "content"
    )
    num_partitions = max(1, files.rdd.getNumPartitions())
    if num_partitions >= num_cores:
        return files.selectExpr("*", "0 AS share", "1 AS shares")
    file_cores_expr = f"greatest(ceil(length(content) * {num_cores / estimate_size_bytes(files)}D), {num_cores // num_partitions})"
    num_shards_expr = f"least(length(content) div {SMALLEST_SHARE_BYTES} + 1, {file_cores_expr}, {min(num_cores, MOST_SHARES)})"
    shards_df = files.selectExpr(
        "*",
        f"explode(sequence(0, {num_shards_expr} - 1)) AS share",
        f"{num_shards_expr} AS shares",
    )
    return shards_df.repartitionById(
        num_cores, F.expr(f"int(pmod(hash(file_name) + share, {num_cores}))")
    )

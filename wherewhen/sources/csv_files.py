"""Read and write CSV for exchange with other tools: UTF-8, a header row, and quotes escaped by doubling.

Output is a directory of part files, each with a header. Values may contain line breaks, so each file
is read by a single task unless the caller marks it as `splittable`.
"""

import re

from pyspark.sql import DataFrame, SparkSession

from wherewhen.operators.ordering import POSITION, number_rows
from wherewhen.settings import NULL_TOKENS
from wherewhen.sources.files import create_overwrite_writer, require_source

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Default names that Spark and pandas assign to columns with no header.
UNNAMED_COLUMN_PATTERN = re.compile(r"_c\d+|unnamed.*")


def is_csv(path: str) -> bool:
    """Return whether the path has a `.csv` or `.bz2` extension."""
    return path.lower().rstrip("/").endswith((".csv", ".bz2"))


def write_csv(df: DataFrame, destination: str, index: str | None = None) -> None:
    """Write CSV, compressed if `destination` ends in `.bz2`. The `index` column comes first, with an empty header."""
    if index:
        other_columns = [name for name in df.columns if name != index]
        df = df.select(index, *other_columns).toDF("", *other_columns)
    compression = (
        "bzip2" if destination.lower().rstrip("/").endswith(".bz2") else "none"
    )
    create_overwrite_writer(df, destination).csv(
        destination, compression=compression, emptyValue="", lineSep="\n", **CSV_OPTIONS
    )


def read_prepared_csv(
    spark: SparkSession, source: str, splittable: bool = False
) -> DataFrame:
    """Read CSV as string columns with lowercase names, converting `NULL_TOKENS` to null.

    `row_id` comes from the column of that name, falling back to the first unnamed column. If neither
    exists, rows are numbered from 0 in path and line order. Set `splittable` if no value contains a
    line break, so that multiple tasks can read a large plain or bz2 file in parallel.
    """
    require_source(spark, source)
    raw_df = spark.read.csv(
        source, multiLine=not splittable, enforceSchema=True, **CSV_OPTIONS
    )
    column_refs = {name.lower(): f"`{name}`" for name in raw_df.columns}
    index_columns = [name for name in column_refs if name == "row_id"] + [
        name for name in column_refs if UNNAMED_COLUMN_PATTERN.fullmatch(name)
    ]
    null_literals = ", ".join(f"'{token}'" for token in NULL_TOKENS)
    data_column_refs = {
        name: ref for name, ref in column_refs.items() if name not in index_columns
    }
    value_exprs = [
        f"IF({ref} IN ({null_literals}), NULL, {ref}) AS `{name}`"
        for name, ref in data_column_refs.items()
    ]
    if index_columns:
        return raw_df.selectExpr(
            f"bigint({column_refs[index_columns[0]]}) AS row_id", *value_exprs
        )
    sort_key_expr = "struct(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id()) AS place"
    numbered = number_rows(
        raw_df.selectExpr(sort_key_expr, f"struct({', '.join(value_exprs)}) AS cells"),
        "place",
    )
    return numbered.rows.selectExpr(f"{POSITION} AS row_id", "cells.*")

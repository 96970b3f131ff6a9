"""Helpers for small files and output directories, built on the session's Hadoop FileSystem API."""

import json
import re
import uuid
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Matches the file and directory names that Spark creates in an output directory.
SPARK_OUTPUT_PATTERN = re.compile(
    r"part-.+|_SUCCESS|_temporary|\..+\.crc|\.spark-staging-.+|\w+=.*"
)

# Matches the string form of a Hadoop FileStatus for a zero-byte file.
EMPTY_FILE_PATTERN = re.compile(
    r"path=(.*?); isDirectory=false; length=0;.*? modification_time=(\d+);"
)


def path_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches the path or glob pattern."""
    fs, path = _get_filesystem_and_path(spark, pattern)
    return bool(fs.globStatus(path))


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI, with the scheme and authority that Spark would use."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def require_source(spark: SparkSession, pattern: str) -> None:
    """Fail fast if no input matches `pattern`."""
    if not path_exists(spark, pattern):
        raise FileNotFoundError(f"No file matches {pattern}")


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(path):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(path))
    return sorted(
        entry.rpartition("/")[2] for entry in _java_array_to_strings(spark, paths)
    )


def list_empty_files(spark: SparkSession, pattern: str) -> list[tuple[str, int]]:
    """Return the path and modification time (ms) of each matching zero-byte file. Spark's sources skip these."""
    fs, path = _get_filesystem_and_path(spark, pattern)
    statuses = fs.listStatus(path) if fs.isDirectory(path) else fs.globStatus(path)
    return [
        (match[1], int(match[2]))
        for status in _java_array_to_strings(spark, statuses)
        if (match := EMPTY_FILE_PATTERN.search(status))
    ]


def get_total_bytes(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, path = _get_filesystem_and_path(spark, directory)
    return fs.getContentSummary(path).getLength()


def compute_fingerprint(spark: SparkSession, pattern: str) -> dict:
    """Return the `path`, latest `modified` time (ms) and total `bytes` of the matching data files."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(pattern)
    )
    stats_df = files_df.selectExpr(
        "coalesce(unix_millis(max(modificationTime)), 0) AS modified",
        "sum(length) AS bytes",
    )
    return {"path": pattern, **stats_df.collect()[0].asDict()}


def require_safe_overwrite(spark: SparkSession, output_dir: str) -> None:
    """Raise if `output_dir` contains anything other than a table written by this library."""
    names = list_names(spark, output_dir)
    fs, marker_path = _get_filesystem_and_path(
        spark, _get_ownership_marker_path(output_dir)
    )
    if names and not (
        fs.exists(marker_path) and all(map(SPARK_OUTPUT_PATTERN.fullmatch, names))
    ):
        raise FileExistsError(
            f"Will not replace {output_dir}: it holds files that no earlier run wrote"
        )


def require_destination(spark: SparkSession, output_dir: str) -> None:
    """Fail fast if `output_dir` is not writable or not safe to overwrite."""
    fs, path = _get_filesystem_and_path(spark, output_dir)
    probe_path = path.suffix(f".probe-{uuid.uuid4().hex}")
    try:
        fs.create(probe_path, False).close()
    except Py4JJavaError as error:
        raise PermissionError(
            f"Cannot write to {output_dir}: {error.java_exception.getMessage()}"
        ) from None
    fs.delete(probe_path, False)
    require_safe_overwrite(spark, output_dir)


def create_overwrite_writer(df: DataFrame, output_dir: str) -> DataFrameWriter:
    """Check that `output_dir` is safe to overwrite, write its ownership marker, and return an overwrite-mode writer."""
    require_safe_overwrite(df.sparkSession, output_dir)
    write_json(
        df.sparkSession,
        _get_ownership_marker_path(output_dir),
        {"written_by": "wherewhen"},
    )
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def write_json(spark: SparkSession, file_path: str, document: Any) -> None:
    """Write a small document as UTF-8 JSON."""
    content = json.dumps(
        document, indent=2, ensure_ascii=False, allow_nan=False
    ).encode()
    fs, path = _get_filesystem_and_path(spark, file_path)
    stream = fs.create(path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_json(spark: SparkSession, file_path: str) -> Any:
    """Read a small JSON document. Return None if it is missing or invalid, e.g. after an interrupted write."""
    fs, path = _get_filesystem_and_path(spark, file_path)
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        return json.loads(stream.readAllBytes())
    except ValueError:
        return None
    finally:
        stream.close()


def _java_array_to_strings(spark: SparkSession, java_array: Any) -> list[str]:
    """Convert a Java array to strings, joining it in the JVM to avoid one Py4J call per element."""
    return [
        text
        for text in spark._jvm.scala.Predef.genericWrapArray(java_array)
        .mkString("\0")
        .split("\0")
        if text
    ]


def _get_ownership_marker_path(output_dir: str) -> str:
    """Return the hidden ownership marker's path. It is a sibling of `output_dir`, so it survives an interrupted write."""
    parent, separator, name = output_dir.rstrip("/").rpartition("/")
    return f"{parent}{separator}.{name}.claim"


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path

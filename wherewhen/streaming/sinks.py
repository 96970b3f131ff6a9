"""Idempotent Parquet sinks and helpers for reading and starting streams."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import Lock
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from wherewhen.runtime import create_local_dataframe
from wherewhen.sources.files import path_exists, create_overwrite_writer

# Process all available data, then stop. Pass `{"processingTime": "1 minute"}` to keep running.
AVAILABLE_NOW_TRIGGER = {"availableNow": True}

# By default, Spark ignores files more than a week older than the newest one it has seen.
UNLIMITED_FILE_AGE = "36500d"

Trigger = Mapping[str, Any]

# RocksDB keeps unbounded state on executor disks, and changelog checkpointing uploads only each batch's changes.
ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_STATE_STORE_CONFIG_LOCK = Lock()


def read_stream(
    spark: SparkSession, path: str, schema: str, max_files_per_trigger: int = 1_000
) -> DataFrame:
    """Read a Parquet file or a directory of Parquet files as a stream."""
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=max_files_per_trigger, maxFileAge=UNLIMITED_FILE_AGE
    )
    # The file source accepts a single file only if its path is a glob pattern.
    parent_dir, separator, basename = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent_dir}{separator}{{{basename}}}")


def start(writer: DataStreamWriter, job_dir: str, trigger: Trigger) -> StreamingQuery:
    """Start a streaming query with its checkpoint location under `job_dir`."""
    return (
        writer.option("checkpointLocation", f"{job_dir}/progress")
        .trigger(**trigger)
        .start()
    )


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Apply `ROCKSDB_STATE_STORE_CONFIG` to queries started in this context, without overriding session settings."""
    with _STATE_STORE_CONFIG_LOCK:
        missing_keys = [
            key
            for key in ROCKSDB_STATE_STORE_CONFIG
            if spark.conf.get(key, None) is None
        ]
        for key in missing_keys:
            spark.conf.set(key, ROCKSDB_STATE_STORE_CONFIG[key])
        try:
            yield
        finally:
            for key in missing_keys:
                spark.conf.unset(key)


class AppendTable(NamedTuple):
    """A Parquet table partitioned by batch ID. A replayed batch overwrites its own partition, so writes are idempotent.

    If `keys` is set, batches hold changes that are merged on read: one row per key (including null keys), with the
    latest non-null value of each column. An upsert therefore writes only the changes and reads no existing data.
    """

    folder: str
    schema: str
    keys: Sequence[str] = ()

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Select the table's columns from `df` and write them to the partition for `batch_id`."""
        partition_path = f"{self.folder}/batch={batch_id}"
        create_overwrite_writer(
            df.selectExpr(*StructType.fromDDL(self.schema).names), partition_path
        ).parquet(partition_path)

    def read(self, spark: SparkSession, max_batch_id: int | None = None) -> DataFrame:
        """Read the table as of `max_batch_id` (inclusive), or as of the latest batch by default."""
        if not path_exists(spark, f"{self.folder}/batch=*"):
            return create_local_dataframe(spark, [], self.schema)
        df = spark.read.schema(f"{self.schema}, batch bigint").parquet(self.folder)
        df = df if max_batch_id is None else df.filter(f"batch <= {max_batch_id}")
        columns = df.drop("batch").columns
        if self.keys:
            value_columns = [name for name in columns if name not in self.keys]
            latest_value_exprs = [
                F.max_by(name, F.when(F.isnotnull(name), F.col("batch"))).alias(name)
                for name in value_columns
            ]
            df = df.groupBy(*self.keys).agg(*latest_value_exprs)
        return df.select(columns)

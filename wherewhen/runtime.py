"""Spark session setup, checkpointing, and size guards for broadcasts and driver collects."""

import atexit
import json
import math
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from types import MappingProxyType
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"

# Broadcast join threshold and per-row hash table overhead, in bytes. Numeric values are estimated at 8 bytes each.
BROADCAST_BYTES, ROW_BYTES = 40_000_000, 64

# Up to this row count, processing in a single task is faster than shuffling.
SMALL_TABLE_MAX_ROWS = 20_000

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library's recommended settings. Any other session also works."""
    builder = SparkSession.builder.appName("wherewhen").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    If none is configured, only a local session falls back to a temporary directory, deleted when Python exits.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_CONFIG_KEY} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="wherewhen-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def pin(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block. Partitions on a lost executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class Counted(NamedTuple):
    """A DataFrame that is cheap to re-read, with its row count and any known byte sizes of variable-length columns."""

    rows: DataFrame
    size: int
    column_bytes: Mapping[str, int] = MappingProxyType({})

    def lookup(self, *columns: str) -> DataFrame:
        """Return `columns` (default: all) as the lookup side of a join, with a broadcast hint if small enough.

        Larger tables get no hint and rely on a skew-aware shuffle join.
        """
        projected = self.with_rows(self.rows.selectExpr(*columns)) if columns else self
        return F.broadcast(projected.rows) if projected.is_small() else projected.rows

    def is_small(self) -> bool:
        """Check whether the table fits the broadcast threshold, measuring variable-length columns of unknown size."""
        names = self.rows.columns
        known_bytes = self.size * (ROW_BYTES + 8 * len(names)) + sum(
            self.column_bytes.get(name, 0) for name in names
        )
        remaining_bytes = BROADCAST_BYTES - known_bytes
        size_aggs = [
            agg
            for name, agg in _build_variable_size_aggs(self.rows).items()
            if name not in self.column_bytes
        ]
        return remaining_bytes >= 0 and (
            not size_aggs or sum(self.rows.agg(*size_aggs).first()) <= remaining_bytes
        )

    def with_rows(self, rows: DataFrame) -> "Counted":
        """Return a copy that keeps the size statistics. `rows` must hold the same rows, but its columns may differ."""
        return self._replace(rows=rows)


def checkpoint_and_count(rows: DataFrame) -> Counted:
    """Checkpoint `rows` and compute the row count and column sizes in the same job. Retried tasks are counted once."""
    observation_name = uuid.uuid4().hex
    size_aggs = _build_variable_size_aggs(rows)
    observed_df = rows.observe(
        observation_name, F.array(F.count("*"), *size_aggs.values()).cast("string")
    )
    checkpointed_df = pin(observed_df)
    # Read the metrics directly: an `Observation` would block on an event that a busy listener queue may drop.
    row_count, *byte_totals = json.loads(
        observed_df._jdf.queryExecution()
        .observedMetrics()
        .apply(observation_name)
        .getString(0)
    )
    return Counted(checkpointed_df, row_count, dict(zip(size_aggs, byte_totals)))


def checkpoint_and_compact(rows: DataFrame) -> Counted:
    """Like `checkpoint_and_count`, for a table that shrinks with each iteration.

    At `SMALL_TABLE_MAX_ROWS` rows or fewer, it is coalesced to one partition so that grouping needs no shuffle.
    """
    checkpointed = checkpoint_and_count(rows)
    return (
        checkpointed.with_rows(checkpointed.rows.coalesce(1))
        if checkpointed.size <= SMALL_TABLE_MAX_ROWS
        else checkpointed
    )


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising `ValueError` if it has more than `limit` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"Expected at most {limit:,} {description}")
    return collected


def collect_arrow_bounded(rows: DataFrame, limit: int, description: str) -> pa.Table:
    """Like `collect_bounded`, but return an Arrow table."""
    collected = rows.limit(limit + 1).toArrow()
    if len(collected) > limit:
        raise ValueError(f"Expected at most {limit:,} {description}")
    return collected


def create_local_dataframe(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local records. The data is embedded in the plan, so reads start no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, record)) for record in records],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema)


def column_names(schema: str) -> list[str]:
    """Parse column names from a DDL schema whose types contain no commas. Unlike Spark's parser, works on executors."""
    return [column.split()[0] for column in schema.split(",")]


def require_columns(rows: DataFrame, names: Iterable[str]) -> None:
    """Fail fast with a `ValueError` listing every required column missing from `rows`."""
    missing = [name for name in names if name not in rows.columns]
    if missing:
        raise ValueError(f"Missing columns: {', '.join(missing)}")


def make_unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with any column of `rows`, ignoring case."""
    existing_names = {column.lower() for column in rows.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_task_count(spark: SparkSession, size: int, fewest: int, most: int) -> int:
    """Return the task count for `size` rows: one per core, adjusted so each task gets `fewest` to `most` rows."""
    usable_cores = min(spark.sparkContext.defaultParallelism, size // fewest)
    return max(1, usable_cores, math.ceil(size / most))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without scanning the data. It is far too high if the size is unknown."""
    return max(1, rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_to_cores(rows: DataFrame) -> DataFrame:
    """Repartition `rows` to one partition per core, unless it already has at least that many."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores) if rows.rdd.getNumPartitions() < num_cores else rows
    )


def run_concurrently(spark: SparkSession, actions: Iterable[Callable[[], Any]]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _build_variable_size_aggs(rows: DataFrame) -> dict[str, Column]:
    """Build an aggregate per variable-length column that estimates its total bytes beyond the fixed 8 per value."""
    size_exprs = {}
    for field in rows.schema:
        quoted_name = f"`{field.name.replace('`', '``')}`"
        data_type = field.dataType
        if isinstance(data_type, (StringType, BinaryType)):
            size_exprs[field.name] = f"octet_length({quoted_name})"
        elif isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            size_exprs[field.name] = f"8L * array_size({quoted_name})"
        elif isinstance(data_type, (ArrayType, MapType, StructType)):
            size_exprs[field.name] = f"octet_length(string({quoted_name}))"
    return {
        name: F.expr(f"coalesce(sum({size_expr}), 0)")
        for name, size_expr in size_exprs.items()
    }

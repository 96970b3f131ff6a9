"""Helpers for comparing Spark query results with DuckDB results on the same tables."""

import math
import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

from wherewhen.queries.incidents_sql import EXPLORATORY_VIEW
from wherewhen.settings import FEATURES

TABLES = (
    "incidents",
    "reports_old",
    "reports_new",
    "menu_requests",
    "scenarios",
    "trial_centres",
)


@contextmanager
def running(spark, queries, data_dir):
    """Yield an Arrow table future per query. The tables are small, so running queries concurrently is much faster."""
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        query: pool.submit(lambda query: query(spark, data_dir).toArrow(), query)
        for query in queries
    }
    pool.shutdown(cancel_futures=True)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def record_shuffles(spark, monkeypatch):
    """Return a list that records the column names of every shuffle in the plans of subsequent checkpoints."""
    shuffles, dataframe_cls = [], type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def recording_checkpoint(df):
        shuffles.extend(get_shuffle_columns(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", recording_checkpoint)
    return shuffles


def get_shuffle_columns(df):
    plan = df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
            "formatted"
        )
    )
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"\) Exchange\nInput \[\d+]: (.*)", plan)
    ]


def with_scan_counter(df):
    """Return an equivalent DataFrame and an accumulator that counts how many times it is scanned."""
    scan_count = df.sparkSession.sparkContext.accumulator(0.0)
    row_count = df.count()

    def count_scans(batches):
        for batch in batches:
            scan_count.add(len(batch) / row_count)
            yield batch

    return df.mapInArrow(count_scans, df.schema), scan_count


def record_fetch_sizes(spark, monkeypatch):
    """Return a list that records the row count of each result collected to the driver while the patch is active."""

    def with_recording(fetch):
        def wrapper(df):
            fetch_sizes.append(len(result := fetch(df)))
            return result

        return wrapper

    fetch_sizes = []
    dataframe_cls = type(spark.range(1))
    for name in ("collect", "toArrow", "toPandas"):
        monkeypatch.setattr(
            dataframe_cls, name, with_recording(getattr(dataframe_cls, name))
        )
    return fetch_sizes


def with_simulated_executor_loss(spark, func):
    """Wrap `func` to drop all shuffle outputs and cached blocks after each call, as if every executor were lost."""

    def wrapper(*args):
        result = func(*args)
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs().keys()):
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        return result

    return wrapper


def run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for table in TABLES:
            if (path := Path(data_dir, f"{table}.parquet")).exists():
                connection.execute(f"CREATE VIEW {table} AS FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


class ScaledView(NamedTuple):
    view: pd.DataFrame
    points: np.ndarray
    trials: dict[int, np.ndarray]


def build_scaled_view(data_dir):
    """Build the exploratory view sorted by `row_id`, its standardised points and trial centres per k, without Spark."""
    view = run_sql(EXPLORATORY_VIEW, data_dir).sort_by("row_id").to_pandas()
    raw = view[list(FEATURES)].to_numpy()
    statement = "SELECT k, latitude, longitude, sin(pi() * hora / 12), cos(pi() * hora / 12) FROM trial_centres"
    trial_rows = (
        run_sql(f"{statement} ORDER BY centre_id", data_dir).to_pandas().to_numpy()
    )
    points, centres = (
        (values - raw.mean(axis=0)) / raw.std(axis=0)
        for values in (raw, trial_rows[:, 1:])
    )
    return ScaledView(
        view, points, {k: centres[trial_rows[:, 0] == k] for k in range(2, 11)}
    )


def assert_same_table(actual, expected):
    """Assert that schemas and rows match, ignoring row order. Floats are compared with a tolerance of 1e-9."""
    assert actual.column_names == expected.column_names
    assert [_normalize_type(dtype) for dtype in actual.schema.types] == [
        _normalize_type(dtype) for dtype in expected.schema.types
    ]
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or _values_close(actual_row, expected_row), (
            actual_row,
            expected_row,
        )


def _normalize_type(data_type):
    return (
        [_normalize_type(data_type.value_type)]
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _sorted_rows(table):
    keys = [
        field.name
        for field in table.schema
        if not pa.types.is_floating(field.type) and field.type.num_fields == 0
    ]
    sorted_table = (
        table.sort_by([(name, "ascending") for name in keys]) if keys else table
    )
    return zip(*(column.to_pylist() for column in sorted_table.columns))


def _values_close(ours, theirs):
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(ours, (list, tuple)) and isinstance(theirs, (list, tuple)):
        return len(ours) == len(theirs) and all(map(_values_close, ours, theirs))
    return ours == theirs

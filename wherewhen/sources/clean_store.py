"""Persistent cache of the clean table, so that repeated analyses skip parsing."""

import logging
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from wherewhen.operators.cleaning import clean
from wherewhen.runtime import repartition_to_cores
from wherewhen.sources import files
from wherewhen.sources.tables import read_prepared, write_table

log = logging.getLogger(__name__)

MANIFEST, TABLE = "manifest.json", "rows"
STORAGE_ERRORS = (OSError, Py4JJavaError, PySparkException)


class CleanTable(NamedTuple):
    """The cleaned rows, including their source columns, and whether they came from an existing cache."""

    rows: DataFrame
    reused: bool


def load_clean_table(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    force: bool = False,
    splittable: bool = False,
) -> CleanTable:
    """Load and clean the prepared table at `source`. Set `splittable` for CSV input with no multiline fields.

    The cache directory `store` is reused if it is at least as recent as the source. It is rebuilt if it is
    stale, missing, corrupt or built from another source, or if `force` is set. Caching is disabled when
    `store` is None. If the cache cannot be written, the rows are computed from the source instead.
    """
    prepared_df = read_prepared(spark, source, splittable)
    clean_df = clean(prepared_df)
    if store is None:
        return CleanTable(clean_df, False)
    fingerprint = files.compute_fingerprint(spark, source)
    cached_df = None if force else _read_if_fresh(spark, store, fingerprint)
    if cached_df is not None and cached_df.dtypes == clean_df.dtypes:
        return CleanTable(cached_df, True)
    try:
        return CleanTable(
            _rebuild_store(
                clean(repartition_to_cores(prepared_df)), store, fingerprint
            ),
            False,
        )
    except STORAGE_ERRORS as error:
        log.warning("Could not store the clean table in %s: %s", store, error)
        return CleanTable(clean_df, False)


def _rebuild_store(rows: DataFrame, store: str, origin: dict) -> DataFrame:
    """Rewrite the cache. The manifest is invalidated first and written last, so a partial write is never reused."""
    spark = rows.sparkSession
    manifest_path = f"{store}/{MANIFEST}"
    table_path = f"{store}/{TABLE}"
    files.write_json(spark, manifest_path, None)
    cached_df = write_table(rows, table_path)
    files.write_json(
        spark,
        manifest_path,
        {"source": origin, "bytes": files.get_total_bytes(spark, table_path)},
    )
    return cached_df


def _read_if_fresh(spark: SparkSession, store: str, origin: dict) -> DataFrame | None:
    """Return the cached rows if the source is unchanged and all cached files are intact, otherwise None."""
    try:
        if (manifest := files.read_json(spark, f"{store}/{MANIFEST}")) is None:
            return None
        cached_fingerprint = manifest["source"]
        table_path = f"{store}/{TABLE}"
        is_same_source = all(
            cached_fingerprint[key] == origin[key] for key in ("path", "bytes")
        )
        is_fresh = (
            is_same_source and cached_fingerprint["modified"] >= origin["modified"]
        )
        if is_fresh and manifest["bytes"] == files.get_total_bytes(spark, table_path):
            # Schema merging reads every Parquet footer, so a corrupt footer is detected here.
            return spark.read.parquet(table_path, mergeSchema=True)
    except STORAGE_ERRORS as error:
        log.warning("Could not read the clean table in %s: %s", store, error)
    return None

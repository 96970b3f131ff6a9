"""Shared helpers for building column expressions."""

import json
from collections.abc import Callable, Mapping
from functools import lru_cache, wraps
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def collection_literal(value: Any, data_type: str) -> Column:
    """Encode a list or dictionary of any size as a single literal."""
    return F.from_json(F.lit(json.dumps(value, ensure_ascii=False)), data_type)


def lookup_value(
    key: Column, mapping: Mapping[str, Any], value_type: str = "string"
) -> Column:
    """Look up `key` in a small mapping, returning null if it is missing."""
    return F.try_element_at(
        collection_literal(mapping, f"map<string,{value_type}>"), key
    )


def sql_double(value: float) -> str:
    """Format a number as a SQL double literal that round-trips exactly."""
    return f"({float(value)!r}D)"


def built_once(build: Callable) -> Callable:
    """Memoize a function that builds expressions, since every Column operation is a call into the JVM.

    The cache key includes the SparkContext, so expressions are rebuilt for a new context.
    """
    cached_build = lru_cache(maxsize=16)(lambda _context, *args: build(*args))
    return wraps(build)(
        lambda *args: cached_build(SparkSession.active().sparkContext, *args)
    )


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Apply `df.where(condition)` without predicate pushdown, so parsed columns are not recomputed.

    Catalyst pushes a filter below a projection by inlining the column's expression at every reference.
    No data source can use a filter on parsed text, so pushdown would only parse each value several
    times. A filter on a generator's output is not pushed down, and does not block other filters.
    """
    return (
        df.withColumn("_passes", F.explode(F.array(condition)))
        .filter("_passes")
        .drop("_passes")
    )

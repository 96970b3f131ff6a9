"""Queries for the clean table, its views, and incident counts by class and time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wherewhen.operators import distributions, quality, views
from wherewhen.operators.classes import drop_rare_classes
from wherewhen.operators.cleaning import CLEAN_COLUMNS
from wherewhen.plans import exploration
from wherewhen.queries.inputs import (
    clean_rows,
    get_incidents_path,
    resolve_output_folder,
)
from wherewhen.runtime import pin
from wherewhen.sources.clean_store import load_clean_table


def clean_incidents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the clean table and return the typed columns and validity flags of every incident."""
    clean_table = load_clean_table(
        spark,
        get_incidents_path(data_dir),
        f"{resolve_output_folder(spark, out_dir)}/clean",
        force=True,
    )
    return clean_table.rows.selectExpr("row_id", *CLEAN_COLUMNS)


def refresh_clean_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh and reload the clean table, returning yearly statistics and whether the reload reused the stored data."""
    source_path = get_incidents_path(data_dir)
    store_path = f"{resolve_output_folder(spark, out_dir)}/clean"
    load_clean_table(spark, source_path, store_path)
    clean_df, reused = load_clean_table(spark, source_path, store_path)
    yearly_stats_df = clean_df.groupBy("year").agg(
        F.expr("count(*) AS n"),
        F.expr("count_if(geo_valid) AS n_geo_valid"),
        F.expr("count_if(has_exact_hour) AS n_exact_hour"),
        F.expr("count(DISTINCT category) AS n_classes"),
        F.expr("min(row_id) AS min_row_id"),
        F.expr("max(row_id) AS max_row_id"),
    )
    return yearly_stats_df.withColumn("reused", F.lit(reused))


def geo_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all incidents with valid coordinates, for maps with no time dimension."""
    return views.geo_view(clean_rows(spark, data_dir))


def supervised_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incidents eligible for training: valid coordinates, an exact hour and a class that is not rare."""
    return views.supervised_view(clean_rows(spark, data_dir))


def exploratory_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incidents for exploration and clustering, imputing missing hours from the reported period."""
    return views.exploratory_view(clean_rows(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and class counts for the clean table and its views."""
    return distributions.dataset_summary(clean_rows(spark, data_dir))


def data_quality_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents with invalid coordinates or missing times by district and year."""
    return quality.data_quality(clean_rows(spark, data_dir))


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all classes by incident count, including rows without valid coordinates or a time."""
    counts_df = distributions.class_counts(clean_rows(spark, data_dir))
    return counts_df.withColumn(
        "in_top15", F.col("rank") <= exploration.MAX_CHART_CLASSES
    )


def class_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imbalance ratio between the most and least frequent classes."""
    return distributions.class_imbalance(clean_rows(spark, data_dir))


def hour_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count geolocated incidents per hour of day, using exact hours only."""
    return distributions.hour_histogram(views.exact_view(clean_rows(spark, data_dir)))


def period_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count geolocated incidents per period of day, including imputed hours."""
    return distributions.period_histogram(exploratory_view(spark, data_dir))


def hourly_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly distribution of each of the twelve most frequent classes."""
    return distributions.hourly_signature(views.exact_view(clean_rows(spark, data_dir)))


def hourly_signature_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly distribution pivoted for a heat map: one row per class, one column per hour."""
    return distributions.hourly_signature_wide(
        views.exact_view(clean_rows(spark, data_dir))
    )


def hour_encoding_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric encodings of each distinct hour in the training data."""
    counts_df = pin(
        views.exact_view(clean_rows(spark, data_dir))
        .groupBy("category", "hour")
        .count()
    )
    hours_df = (
        drop_rare_classes(counts_df, views.MIN_CLASS_ROWS, weight="count")
        .select("hour")
        .distinct()
    )
    return views.with_hour_features(hours_df).drop("period")


def exploration_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the tables for all eight exploratory charts and return their data points."""
    return exploration.run_exploration(
        spark,
        get_incidents_path(data_dir),
        f"{resolve_output_folder(spark, out_dir)}/reports",
    )


def class_point_cloud(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the sample for a 3D plot of location, hour and class."""
    reports_dir = f"{resolve_output_folder(spark, out_dir)}/reports"
    return exploration.run_class_point_cloud(
        spark, get_incidents_path(data_dir), reports_dir
    )

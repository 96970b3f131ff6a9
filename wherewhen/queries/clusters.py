"""Queries that cluster incidents in space and cyclic time, and that evaluate and profile the clusters."""

from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from wherewhen.clustering import dbscan, hdbscan, neighbours, profile, validity
from wherewhen.clustering.distinct import DistinctPoints
from wherewhen.clustering.kmeans import PointCloud, assign
from wherewhen.operators.scaling import STANDARD_FEATURES, Scaler, standard_scale
from wherewhen.operators.views import with_hour_features
from wherewhen.plans import clustering
from wherewhen.plans.exploration import sample_point_cloud
from wherewhen.plans.feature_study import run_feature_study
from wherewhen.plans.maps import MAP_SAMPLE_SIZE
from wherewhen.plans.stability import run_stability
from wherewhen.queries.inputs import (
    clean_rows,
    get_incidents_path,
    resolve_output_folder,
)
from wherewhen.runtime import collect_bounded, create_local_dataframe, pin
from wherewhen.sources.tables import read_table

TRIAL_K = 9
TRIAL_ITERATIONS = 20
MAX_TRIAL_CENTRES = 10_000


class TrialCentres(NamedTuple):
    """A set of manually chosen centres: `centre_id` values in ascending order and their standardised coordinates."""

    ids: list[int]
    centres: np.ndarray


def cluster_analysis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full clustering analysis, write its reports, and return the clusters for the selected k."""
    return clustering.run_clustering(
        spark,
        get_incidents_path(data_dir),
        f"{resolve_output_folder(spark, out_dir)}/reports",
    )


def cluster_feature_study(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit nine clusters under four feature and scaling configurations, and measure each fit's association with incident class."""
    return run_feature_study(
        spark,
        get_incidents_path(data_dir),
        f"{resolve_output_folder(spark, out_dir)}/reports",
    )


def cluster_stability(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run five independent fits of nine clusters, and return their pairwise agreement and per-cluster recovery."""
    return run_stability(
        spark,
        get_incidents_path(data_dir),
        f"{resolve_output_folder(spark, out_dir)}/reports",
    )


def assign_nearest_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each incident to the nearest of the nine trial centres."""
    return _assign_trial_clusters(spark, data_dir).select(
        "row_id", "cluster", "distance"
    )


def kmeans_from_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 20 k-means iterations over all incidents from the nine trial centres, and return the updated centres."""
    points_df, centres_by_k = _load_points_and_trial_centres(spark, data_dir)
    rows = []
    with PointCloud.of(points_df, STANDARD_FEATURES) as cloud:
        if cloud.sizes and TRIAL_K in centres_by_k:
            ids, initial_centres = centres_by_k[TRIAL_K]
            (result,) = cloud.refine([initial_centres], TRIAL_ITERATIONS)
            rows = zip(ids, *result.centres.T, result.sizes, result.errors)
    feature_schema = ", ".join(f"{name} double" for name in STANDARD_FEATURES)
    return create_local_dataframe(
        spark, rows, f"centre_id bigint, {feature_schema}, n bigint, sse double"
    )


def kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means with nine clusters and return each incident's cluster assignment."""
    points_df, scaler = _load_scaled_points(spark, data_dir)
    return (
        clustering.fit_clusters(points_df, scaler)
        .assign(points_df)
        .select("row_id", "cluster", "distance")
    )


def kmeans_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means for each k from 2 to 10, and return the scores and the selected k."""
    points_df, _ = _load_scaled_points(spark, data_dir)
    with PointCloud.of(points_df, STANDARD_FEATURES) as cloud:
        return create_local_dataframe(
            spark, clustering.run_k_sweep(cloud), clustering.SWEEP_SCHEMA
        )


def kmeans_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit nine clusters for each of the top six classes separately, so that the two largest classes do not dominate."""
    points_df, _ = _load_scaled_points(spark, data_dir, "category")
    return clustering.cluster_each_class(points_df).select(
        "row_id", "category", "cluster", "distance"
    )


def cluster_validity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inertia and the Davies-Bouldin and Calinski-Harabasz indices for each set of trial centres."""
    points_df, centres_by_k = _load_points_and_trial_centres(spark, data_dir)
    with PointCloud.of(points_df, STANDARD_FEATURES) as cloud:
        results = (
            cloud.refine(
                [trial.centres for trial in centres_by_k.values()], iterations=0
            )
            if cloud.sizes
            else []
        )
        scores = validity.validity_scores(cloud, dict(zip(centres_by_k, results)))
    schema = "k int, n_clusters int, inertia double, davies_bouldin double, calinski_harabasz double"
    return create_local_dataframe(
        spark, [(k, *score) for k, score in scores.items()], schema
    )


def silhouette_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean silhouette score for each set of trial centres and flag the best k."""
    points_df, centres_by_k = _load_points_and_trial_centres(spark, data_dir)
    with PointCloud.of(points_df, STANDARD_FEATURES) as cloud:
        scores = validity.silhouettes(
            cloud,
            {k: trial.centres for k, trial in centres_by_k.items() if cloud.sizes},
        )
    rows = [(k, *score, k == validity.best_k(scores)) for k, score in scores.items()]
    return create_local_dataframe(
        spark, rows, "k int, n_clusters int, silhouette double, is_chosen boolean"
    )


def cluster_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the size, location, typical hour and top classes of each trial cluster."""
    profile_df = pin(
        profile.cluster_profile(_assign_trial_clusters(spark, data_dir, "category"))
    )
    clustering.write_profile(
        profile_df,
        f"{resolve_output_folder(spark, out_dir)}/reports/{clustering.OUTPUTS['profile']}",
    )
    return profile_df


def cluster_map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the map layer for the trial clusters: 6,000 sampled points and one annotated marker per cluster."""
    assignments_df = _assign_trial_clusters(spark, data_dir, "category")
    return profile.cluster_map_layer(
        assignments_df, profile.cluster_profile(assignments_df), MAP_SAMPLE_SIZE
    )


def cluster_point_cloud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample incidents for a 3D plot of location, hour and trial cluster."""
    return sample_point_cloud(_assign_trial_clusters(spark, data_dir), "cluster")


def dbscan_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run DBSCAN on all incidents to find dense clusters of any shape, labelling the remaining points as noise."""
    return dbscan.dbscan(_load_distinct_points(spark, data_dir)).select(
        "row_id", "is_core", "cluster"
    )


def dbscan_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how DBSCAN clusters and noise vary with the radius and the minimum number of points."""
    return dbscan.dbscan_sweep(
        _load_distinct_points(spark, data_dir), clustering.DBSCAN_SETTINGS
    )


def core_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each incident's distance to its 10th, 25th and 100th nearest neighbour."""
    distances_df = neighbours.core_distances(
        _load_distinct_points(spark, data_dir), (10, 25, 100), ids_only=True
    )
    return distances_df.select("row_id", "core_10", "core_25", "core_100")


def hdbscan_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run HDBSCAN to find the most stable clusters across all density levels, with no radius parameter."""
    return hdbscan.hdbscan(_load_distinct_points(spark, data_dir)).select(
        "row_id", "cluster"
    )


def hdbscan_cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each HDBSCAN cluster by location, time and class, including noise as cluster -1."""
    return profile.cluster_profile(
        hdbscan.hdbscan(_load_distinct_points(spark, data_dir, "category"))
    )


def hdbscan_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how HDBSCAN clusters and noise vary with the minimum cluster size."""
    return hdbscan.hdbscan_sweep(
        _load_distinct_points(spark, data_dir), clustering.HDBSCAN_SIZES
    )


def _load_scaled_points(
    spark: SparkSession, data_dir: str, *columns: str
) -> tuple[DataFrame, Scaler]:
    return clustering.scaled_points(clean_rows(spark, data_dir), *columns)


def _load_distinct_points(
    spark: SparkSession, data_dir: str, *columns: str
) -> DistinctPoints:
    points_df, _ = _load_scaled_points(spark, data_dir, *columns)
    return DistinctPoints.of(points_df, STANDARD_FEATURES)


def _load_points_and_trial_centres(
    spark: SparkSession, data_dir: str, *columns: str
) -> tuple[DataFrame, dict[int, TrialCentres]]:
    """Return the scaled points and the trial centres for each k, standardised with the same scaler."""
    points_df, scaler = _load_scaled_points(spark, data_dir, *columns)
    centres_df = read_table(spark, data_dir, "trial_centres").withColumnsRenamed(
        {"latitude": "lat", "longitude": "lon", "hora": "hour"}
    )
    scaled_centres_df, _ = standard_scale(with_hour_features(centres_df), scaler)
    centre_rows = collect_bounded(
        scaled_centres_df.select("k", "centre_id", *STANDARD_FEATURES),
        MAX_TRIAL_CENTRES,
        "trial centres",
    )
    centres_by_k = {}
    for k, centres in groupby(sorted(centre_rows), key=lambda centre: centre.k):
        _, ids, *feature_values = zip(*centres)
        centres_by_k[k] = TrialCentres(list(ids), np.column_stack(feature_values))
    return points_df, centres_by_k


def _assign_trial_clusters(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    points_df, centres_by_k = _load_points_and_trial_centres(spark, data_dir, *columns)
    ids, centres = centres_by_k.get(TRIAL_K, ([], []))
    return assign(points_df, STANDARD_FEATURES, [centres], names=ids)

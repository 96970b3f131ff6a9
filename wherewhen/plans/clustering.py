"""Clustering analysis: select k for k-means, profile the clusters, and compare with DBSCAN and HDBSCAN.

The clusters are exploratory. They do not prove that the incidents form distinct groups.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wherewhen.clustering.dbscan import DbscanParams, dbscan_sweep
from wherewhen.clustering.distinct import DistinctPoints
from wherewhen.clustering.hdbscan import hdbscan_sweep
from wherewhen.clustering.kmeans import PointCloud, assign
from wherewhen.clustering.profile import cluster_map_layer, cluster_profile
from wherewhen.clustering.validity import best_k, silhouettes, validity_scores
from wherewhen.functions.basics import collection_literal
from wherewhen.functions.ranking import category_to_label
from wherewhen.operators.classes import top_classes
from wherewhen.operators.scaling import STANDARD_FEATURES, Scaler, standard_scale
from wherewhen.operators.views import exploratory_view, with_hour_features
from wherewhen.plans.exploration import sample_point_cloud
from wherewhen.plans.inputs import resolve_clean_table
from wherewhen.plans.maps import MAP_SAMPLE_SIZE
from wherewhen.runtime import create_local_dataframe, pin, run_concurrently
from wherewhen.settings import SEED
from wherewhen.sources.csv_files import write_csv
from wherewhen.sources.metric_documents import write_clustering_metrics
from wherewhen.sources.tables import write_table

CANDIDATE_KS = range(2, 11)
SWEEP_STARTS, FINAL_STARTS = 3, 5
DBSCAN_SETTINGS = tuple(
    DbscanParams(eps, min_samples)
    for eps in (0.2, 0.3, 0.5)
    for min_samples in (10, 25)
)
HDBSCAN_SIZES = (100, 250, 500)

OUTPUTS = {
    "sweep": "clustering/sweep",
    "profile": "clustering/profile.csv",
    "map_layer": "maps/clusters",
    "point_cloud": "point_clouds/clusters",
}

SWEEP_SCHEMA = """k int, centres array<array<double>>, inertia double, silhouette double,
    davies_bouldin double, calinski_harabasz double, is_chosen boolean"""


class SweepResult(NamedTuple):
    """The result for one value of k in a sweep. Fields match `SWEEP_SCHEMA`."""

    k: int
    centres: list[list[float]]
    inertia: float
    silhouette: float | None
    davies_bouldin: float | None
    calinski_harabasz: float | None
    is_chosen: bool


class SpaceTimeClusters(NamedTuple):
    """Fitted cluster centres and their scaler, used to assign new rows to clusters."""

    scaler: Scaler
    centres: list[list[float]]

    def assign(self, df: DataFrame) -> DataFrame:
        """Add `cluster` and `distance` to a DataFrame that has the unscaled features."""
        scaled_df, _ = standard_scale(df.drop(*STANDARD_FEATURES), self.scaler)
        return assign(scaled_df, STANDARD_FEATURES, [self.centres])


def scaled_points(clean_df: DataFrame, *columns: str) -> tuple[DataFrame, Scaler]:
    """Materialize the exploratory view's coordinates, hour and `columns`, and add the standardised features."""
    points_df = pin(
        exploratory_view(clean_df).select("row_id", "lat", "lon", "hour", *columns)
    )
    return standard_scale(with_hour_features(points_df))


def fit_clusters(
    points_df: DataFrame, scaler: Scaler, k: int = 9, seed: int = SEED
) -> SpaceTimeClusters:
    """Fit k-means on scaled points, keeping the best of five initialisations."""
    with PointCloud.of(points_df, STANDARD_FEATURES, seed=seed) as cloud:
        fitted = cloud.fit([k], FINAL_STARTS)
    return SpaceTimeClusters(scaler, fitted[0, k].centres.tolist() if fitted else [])


def cluster_each_class(
    points_df: DataFrame, n_classes: int = 6, k: int = 9, seed: int = SEED
) -> DataFrame:
    """Fit k-means separately for each of the most frequent classes and return their points with `cluster` and `distance`."""
    class_names = [row.category for row in top_classes(points_df, n_classes).collect()]
    labelled_df = points_df.withColumn(
        "model", category_to_label(F.col("category"), class_names)
    ).filter("model IS NOT NULL")
    with PointCloud.of(labelled_df, STANDARD_FEATURES, "model", seed) as cloud:
        fitted = cloud.fit([k], SWEEP_STARTS)
    centres = [fitted[model_id, k].centres for model_id in range(len(class_names))]
    return assign(labelled_df, STANDARD_FEATURES, centres, "model").drop("model")


def run_k_sweep(
    cloud: PointCloud, k_values: Sequence[int] = CANDIDATE_KS
) -> list[SweepResult]:
    """Fit and score each k, selecting the highest silhouette. Return an empty list if there are too few distinct points."""
    if not cloud.has_distinct(max(k_values) + 1):
        return []
    fitted = {
        k: clustering
        for (_, k), clustering in cloud.fit(k_values, SWEEP_STARTS).items()
    }
    validity = validity_scores(cloud, fitted)
    scores = silhouettes(
        cloud, {k: clustering.centres for k, clustering in fitted.items()}
    )
    return [
        SweepResult(
            k,
            fitted[k].centres.tolist(),
            inertia,
            scores[k].score,
            *indices,
            k == best_k(scores),
        )
        for k, (_, inertia, *indices) in sorted(validity.items())
    ]


def run_clustering(
    spark: SparkSession, source: str | DataFrame, reports_dir: str, seed: int = SEED
) -> DataFrame:
    """Run the full analysis, write its `OUTPUTS` and metrics, and return the cluster profile for the selected k."""
    points_df, scaler = scaled_points(
        resolve_clean_table(spark, source, read_once=True), "category"
    )
    (sweep, model, profile_df), density_metrics = run_concurrently(
        spark,
        [
            lambda: _run_kmeans_and_write_reports(points_df, scaler, reports_dir, seed),
            lambda: _run_density_sweeps(points_df),
        ],
    )
    k, silhouette = next(
        ((result.k, result.silhouette) for result in sweep if result.is_chosen),
        (None, None),
    )
    model_summary = {
        "chosen_k": k,
        "silhouette": silhouette,
        "centres": model.centres,
        "scaler": scaler._asdict(),
    }
    per_k = [result._asdict() for result in sweep]
    write_clustering_metrics(
        spark,
        reports_dir,
        per_k,
        n_rows=points_df.count(),
        **model_summary,
        **density_metrics,
        files=OUTPUTS,
    )
    return profile_df.select(
        "cluster",
        F.lit(k).cast("int").alias("k"),
        F.lit(silhouette).cast("double").alias("silhouette"),
        F.get(
            collection_literal(model.centres, "array<array<double>>"), F.col("cluster")
        ).alias("centre"),
        *profile_df.columns[1:],
    )


def write_profile(profile_df: DataFrame, destination: str) -> None:
    """Write a cluster profile as a single CSV file, sorted by descending cluster size."""
    write_csv(
        profile_df.coalesce(1).sortWithinPartitions(F.desc("n"), "cluster"), destination
    )


def _run_kmeans_and_write_reports(
    points_df: DataFrame, scaler: Scaler, reports_dir: str, seed: int
) -> tuple[list[SweepResult], SpaceTimeClusters, DataFrame]:
    spark = points_df.sparkSession
    paths = {name: f"{reports_dir}/{path}" for name, path in OUTPUTS.items()}
    with PointCloud.of(points_df, STANDARD_FEATURES, seed=seed) as cloud:
        sweep = run_k_sweep(cloud)
        k = next((result.k for result in sweep if result.is_chosen), None)
        model = SpaceTimeClusters(
            scaler, cloud.fit([k], FINAL_STARTS)[0, k].centres.tolist() if k else []
        )
    clustered_df = model.assign(points_df)
    profile_df = pin(cluster_profile(clustered_df))
    run_concurrently(
        spark,
        [
            lambda: write_table(
                create_local_dataframe(spark, sweep, SWEEP_SCHEMA).coalesce(1),
                paths["sweep"],
            ),
            lambda: write_profile(profile_df, paths["profile"]),
            lambda: write_table(
                cluster_map_layer(clustered_df, profile_df, MAP_SAMPLE_SIZE, seed),
                paths["map_layer"],
            ),
            lambda: write_table(
                sample_point_cloud(clustered_df, "cluster", seed=seed),
                paths["point_cloud"],
            ),
        ],
    )
    return sweep, model, profile_df


def _run_density_sweeps(points_df: DataFrame) -> dict[str, list[dict]]:
    distinct_points = DistinctPoints.of(points_df, STANDARD_FEATURES)
    sweeps = {
        "dbscan": lambda: dbscan_sweep(distinct_points, DBSCAN_SETTINGS).collect(),
        "hdbscan": lambda: hdbscan_sweep(distinct_points, HDBSCAN_SIZES).collect(),
    }
    results = run_concurrently(points_df.sparkSession, sweeps.values())
    return {
        name: [row.asDict() for row in sorted(rows)]
        for name, rows in zip(sweeps, results)
    }

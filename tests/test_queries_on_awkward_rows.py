"""Check queries with no SQL equivalent against brute-force references and invariants, on synthetic edge-case tables."""

from collections import Counter

import numpy as np
import pytest

from tests import brute_force
from tests.comparing import run_sql, running, build_scaled_view
from wherewhen.queries import (
    classifiers,
    clusters,
    features,
    features_sql,
    incidents,
    incidents_sql,
    maps,
    menus,
)

TRAINERS = [
    classifiers.train_logistic_regression,
    classifiers.train_random_forest,
    classifiers.train_boosted_trees,
    classifiers.train_boosted_trees_balanced,
]
SAMPLING_QUERIES = [incidents.class_point_cloud, clusters.cluster_point_cloud]
QUERIES = [
    *SAMPLING_QUERIES,
    maps.map_point_sample,
    features.stratified_split,
    clusters.cluster_analysis,
    clusters.kmeans_from_centres,
    clusters.silhouette_by_k,
    clusters.kmeans_by_class,
    clusters.dbscan_clusters,
    clusters.dbscan_sweep,
    clusters.core_distances,
    clusters.hdbscan_clusters,
    classifiers.compare_models,
    *TRAINERS,
    classifiers.temporal_validation,
    menus.scenario_report,
]


@pytest.fixture(scope="module")
def result(spark, awkward_dir):
    """Yield a function that returns a query's result as a pandas DataFrame sorted by its first column."""
    with running(spark, QUERIES, awkward_dir) as futures:
        yield lambda query: futures[query].result().sort_by(
            futures[query].result().column_names[0]
        ).to_pandas()


@pytest.fixture(scope="module")
def scaled(awkward_dir):
    return build_scaled_view(awkward_dir)


@pytest.mark.parametrize("query", SAMPLING_QUERIES)
def test_point_cloud_includes_all_rows_of_small_view(result, scaled, query):
    cloud = result(query)
    assert cloud.row_id.equals(scaled.view.row_id)
    assert np.allclose(cloud.lat_norm, (scaled.view.lat + 24.1) / 0.8)


def test_map_point_sample_includes_all_rows_of_small_view(result, awkward_dir):
    expected = (
        run_sql(incidents_sql.GEO_VIEW, awkward_dir)
        .sort_by("row_id")
        .drop_columns("district")
    )
    assert result(maps.map_point_sample).equals(expected.to_pandas())


def test_stratified_split_matches_per_class_quotas(result, awkward_dir):
    split = result(features.stratified_split)
    quotas = run_sql(features_sql.BALANCED_WEIGHTS, awkward_dir).to_pylist()
    assert Counter(split.category[split.is_test]) == {
        row["category"]: row["n_test"] for row in quotas
    }


def test_cluster_analysis_matches_nearest_centre_assignments(result, scaled):
    analysis = result(clusters.cluster_analysis)
    centres = np.stack(analysis.centre)
    labels, _ = brute_force.nearest_centre(scaled.points, centres)
    assert (
        analysis.cluster.tolist() == list(range(analysis.k[0]))
        and analysis.n.tolist() == np.bincount(labels).tolist()
    )
    assert np.allclose(analysis.hour_median, scaled.view.hour.groupby(labels).median())
    assert np.allclose(centres, brute_force.lloyd(scaled.points, centres, 1), atol=0.05)


def test_kmeans_from_centres_matches_brute_force(result, scaled):
    centres = result(clusters.kmeans_from_centres).to_numpy()[:, 1:5]
    assert centres == pytest.approx(
        brute_force.lloyd(scaled.points, scaled.trials[9], 20)
    )


def test_silhouette_is_exact_for_small_view(result, scaled):
    for row in result(clusters.silhouette_by_k).itertuples():
        labels, _ = brute_force.nearest_centre(scaled.points, scaled.trials[row.k])
        assert row.silhouette == pytest.approx(
            brute_force.silhouette(scaled.points, labels), abs=1e-6
        )


def test_duplicate_points_within_class_get_same_cluster(result, scaled):
    members = result(clusters.kmeans_by_class).merge(scaled.view)
    assert members.category.nunique() == 6
    assert (
        members.groupby(["category", "lat", "lon", "hour"]).cluster.nunique().max() == 1
    )


def test_dbscan_and_parameter_sweep_match_brute_force(result, scaled):
    is_core, labels = brute_force.dbscan(scaled.points, 0.3, 10)
    assert result(clusters.dbscan_clusters).is_core.tolist() == is_core.tolist()
    assert result(clusters.dbscan_clusters).cluster.tolist() == labels.tolist()
    for row in result(clusters.dbscan_sweep).itertuples():
        is_core, labels = brute_force.dbscan(scaled.points, row.eps, row.min_samples)
        assert (row.n_clusters, row.n_core, row.n_noise) == (
            labels.max() + 1,
            is_core.sum(),
            (labels < 0).sum(),
        )


def test_core_distances_and_hdbscan_match_brute_force(result, scaled):
    assert np.allclose(
        result(clusters.core_distances).core_25,
        brute_force.core_distances(scaled.points, 25),
    )
    expected_labels = brute_force.hdbscan(scaled.points, 100)
    assert (
        brute_force.adjusted_rand_index(
            result(clusters.hdbscan_clusters).cluster, expected_labels
        )
        > 0.95
    )


@pytest.mark.parametrize("query", TRAINERS)
def test_leaderboard_accuracy_matches_trainer_predictions(result, query):
    predictions = result(query)
    leaderboard = result(classifiers.compare_models).set_index("model")
    test_set = predictions[predictions.is_test]
    assert predictions.is_test.equals(result(features.stratified_split).is_test)
    assert (
        leaderboard.accuracy[query.__name__.removeprefix("train_")]
        == (test_set.prediction == test_set.category).mean()
    )
    assert leaderboard.accuracy[leaderboard.is_best].tolist() == [
        leaderboard.accuracy[leaderboard.ordinal > 2].max()
    ]


def test_temporal_validation_excludes_rows_with_null_dates(result, awkward_dir):
    view = run_sql(incidents_sql.SUPERVISED_VIEW, awkward_dir).to_pandas()
    test_set = view[view.year >= 2021]
    majority_class = view.category[view.year < 2021].mode()[0]
    expected = (
        (test_set.category == majority_class)
        .groupby(test_set.occurred_at.dt.month)
        .agg(["size", "mean"])
    )
    actual = result(classifiers.temporal_validation).sort_values("month")
    assert actual[["month", "n", "baseline_accuracy"]].to_numpy() == pytest.approx(
        expected.reset_index().to_numpy()
    )


def test_scenario_report_scores_distant_location_and_skips_invalid_hour(result):
    assert Counter(result(menus.scenario_report).title) == {
        "Centre at night": 3,
        "Far away": 3,
    }

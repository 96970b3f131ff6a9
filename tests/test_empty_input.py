import pytest

from tests.comparing import running
from tests.making import make_edge_case_tables, write_tables
from wherewhen.queries import (
    classifiers,
    clusters,
    features,
    incidents,
    maps,
    menus,
    preparation,
    scores,
    streams,
    study,
)

EXPECTED_ROW_COUNTS = {
    study.full_study_run: 7,
    preparation.prepare_workbooks: 0,
    preparation.filled_coordinate_impact: 3,
    incidents.dataset_summary: 1,
    incidents.class_imbalance: 0,
    incidents.hour_histogram: 24,
    incidents.period_histogram: 4,
    maps.city_density: 0,
    maps.class_excess_map: 0,
    maps.focus_region_split: 2,
    features.one_hot_classes: 0,
    features.balanced_class_weights: 0,
    features.scale_request_features: 0,
    clusters.kmeans_from_centres: 0,
    clusters.kmeans_by_class: 0,
    clusters.silhouette_by_k: 0,
    clusters.hdbscan_clusters: 0,
    clusters.cluster_feature_study: 0,
    clusters.cluster_stability: 0,
    classifiers.baseline_models: 0,
    classifiers.refresh_model_from_reports: 0,
    classifiers.calibrate_class_probabilities: 0,
    classifiers.train_random_forest: 0,
    scores.class_report: 0,
    scores.metrics_json_roundtrip: 0,
    menus.request_menus: 0,
    menus.frequency_request_menus: 0,
    streams.period_density_stream: 0,
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the queries with empty incident and report tables; requests, scenarios and initial centroids keep their rows."""
    tables = make_edge_case_tables()
    tables |= {
        name: tables[name][:0]
        for name in ("incidents", "reports_old", "reports_new", "workbooks")
    }
    with running(
        spark,
        EXPECTED_ROW_COUNTS,
        write_tables(tmp_path_factory.mktemp("empty"), tables),
    ) as futures:
        yield futures


@pytest.mark.parametrize("query", EXPECTED_ROW_COUNTS)
def test_empty_input_returns_expected_row_count(results, query):
    assert len(results[query].result()) == EXPECTED_ROW_COUNTS[query]

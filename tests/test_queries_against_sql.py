"""Compare every query that has a SQL equivalent with DuckDB, on both sample and synthetic edge-case tables."""

import pytest

from tests.comparing import assert_same_table, run_sql, running
from wherewhen.queries import (
    classifiers,
    clusters,
    clusters_sql,
    features,
    features_sql,
    incidents,
    incidents_sql,
    maps,
    maps_sql,
    menus,
    menus_sql,
    preparation,
    preparation_sql,
    scores,
    scores_sql,
    streams,
)

STATEMENTS = {
    preparation.prepare_reports: preparation_sql.PREPARED_REPORTS,
    preparation.union_report_layouts: preparation_sql.STACKED_REPORTS,
    preparation.select_city_reports: preparation_sql.CITY_REPORTS,
    preparation.standardize_addresses: preparation_sql.STANDARD_ADDRESSES,
    preparation.standardize_times: preparation_sql.STANDARD_TIMES,
    preparation.class_spellings: preparation_sql.CLASS_SPELLINGS,
    preparation.fill_coordinates: preparation_sql.FILLED_COORDINATES,
    preparation.coordinate_fill_error: preparation_sql.FILL_ERROR,
    preparation.preparation_funnel: preparation_sql.PREPARATION_FUNNEL,
    preparation.prepared_csv_roundtrip: preparation_sql.INCIDENTS_THROUGH_CSV,
    preparation.reports_to_hourly_signature: preparation_sql.HOURLY_SIGNATURE_OF_REPORTS,
    incidents.clean_incidents: incidents_sql.CLEAN_INCIDENTS,
    streams.clean_incident_stream: incidents_sql.CLEAN_INCIDENTS,
    incidents.refresh_clean_table: incidents_sql.CLEAN_TABLE_BY_YEAR,
    incidents.geo_view: incidents_sql.GEO_VIEW,
    incidents.supervised_view: incidents_sql.SUPERVISED_VIEW,
    incidents.exploratory_view: incidents_sql.EXPLORATORY_VIEW,
    incidents.dataset_summary: incidents_sql.DATASET_SUMMARY,
    incidents.data_quality_by_district: incidents_sql.QUALITY_BY_DISTRICT,
    incidents.class_counts: incidents_sql.CLASS_COUNTS,
    incidents.class_imbalance: incidents_sql.CLASS_IMBALANCE,
    incidents.hour_histogram: incidents_sql.HOUR_HISTOGRAM,
    incidents.period_histogram: incidents_sql.PERIOD_HISTOGRAM,
    incidents.hourly_signature: incidents_sql.HOURLY_SIGNATURE,
    incidents.hourly_signature_wide: incidents_sql.WIDE_HOURLY_SIGNATURE,
    incidents.hour_encoding_table: incidents_sql.HOUR_ENCODINGS,
    incidents.exploration_report: incidents_sql.CHART_ITEMS,
    maps.density_map_layers: maps_sql.DENSITY_LAYERS,
    maps.city_density: maps_sql.CITY_DENSITY,
    maps.focus_density: maps_sql.FOCUS_DENSITY,
    maps.outside_focus_density: maps_sql.OUTSIDE_FOCUS_DENSITY,
    maps.density_by_period: maps_sql.DENSITY_BY_PERIOD,
    maps.density_by_hour: maps_sql.DENSITY_BY_HOUR,
    maps.density_by_class: maps_sql.DENSITY_BY_CLASS,
    maps.class_excess_map: maps_sql.CLASS_EXCESS,
    maps.hex_density: maps_sql.HEX_DENSITY,
    maps.focus_region_split: maps_sql.FOCUS_REGIONS,
    maps.hotspot_overlap: maps_sql.HOTSPOT_OVERLAP,
    streams.period_density_stream: maps_sql.PERIOD_CELL_COUNTS,
    features.standard_scaled_features: features_sql.STANDARD_FEATURES,
    features.minmax_scaled_features: features_sql.MINMAX_FEATURES,
    features.scale_request_features: features_sql.REQUEST_FEATURES,
    features.one_hot_classes: features_sql.ONE_HOT_CLASSES,
    features.index_labels: features_sql.INDEXED_LABELS,
    features.balanced_class_weights: features_sql.BALANCED_WEIGHTS,
    clusters.assign_nearest_centre: clusters_sql.NEAREST_CENTRES,
    clusters.cluster_validity_scores: clusters_sql.VALIDITY_SCORES,
    clusters.cluster_profile: clusters_sql.CLUSTER_PROFILE,
    classifiers.baseline_models: scores_sql.BASELINE_SCORES,
    scores.frequency_model_scores: scores_sql.FREQUENCY_SCORES,
    scores.classification_metrics: scores_sql.CLASSIFICATION_METRICS,
    scores.top_k_accuracy: scores_sql.TOP_K_ACCURACY,
    scores.confusion_matrix: scores_sql.CONFUSION_MATRIX,
    scores.class_report: scores_sql.CLASS_REPORT,
    scores.select_model: scores_sql.BEST_MODELS,
    scores.menu_hit_rate_by_district: scores_sql.MENU_HIT_RATES,
    scores.metrics_json_roundtrip: scores_sql.PUBLISHED_METRICS,
    menus.validate_requests: menus_sql.CHECKED_REQUESTS,
    menus.spoken_class_labels: menus_sql.SPOKEN_CLASSES,
    menus.frequency_request_menus: menus_sql.FREQUENCY_MENUS,
    streams.menu_offers_stream: menus_sql.HOURLY_OFFERS,
}


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    with running(spark, STATEMENTS, data_dir) as futures:
        yield futures


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_sql(query, data_dir, results):
    assert_same_table(results[query].result(), run_sql(STATEMENTS[query], data_dir))

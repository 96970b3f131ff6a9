import json

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.comparing import run_sql, build_scaled_view
from tests.making import column
from wherewhen import cli
from wherewhen.operators.views import exploratory_view
from wherewhen.plans.feature_study import (
    STUDY_RESULTS_FILE,
    Setup,
    load_feature_cluster_models,
    run_feature_study,
)
from wherewhen.queries import clusters
from wherewhen.queries.inputs import clean_rows, get_incidents_path


def entropy(*columns):
    probs = pd.DataFrame(dict(enumerate(columns))).value_counts(normalize=True)
    return -(probs * np.log(probs)).sum()


def test_each_config_is_evaluated_on_its_own_features(spark, medium_dir, tmp_path):
    results = {
        row.setup: row
        for row in clusters.cluster_feature_study(
            spark, medium_dir, str(tmp_path)
        ).collect()
    }
    view, points, _ = build_scaled_view(medium_dir)
    place_types = view.merge(
        run_sql(
            "SELECT row_id, descr_tipolocal AS kind FROM incidents", medium_dir
        ).to_pandas()
    ).kind
    one_hot = pd.get_dummies(
        place_types.where(
            place_types.isin(place_types.value_counts().index[:8]), "OUTROS_AGRUPADOS"
        )
    )
    matrices = {
        "place": points[:, :2],
        "place_time": points,
        "minmax": (points - points.min(axis=0)) / np.ptp(points, axis=0),
        "context": np.hstack([points, one_hot]),
    }
    models = load_feature_cluster_models(spark, f"{tmp_path}/reports")
    has_category = view.category.notna().to_numpy()
    df = exploratory_view(clean_rows(spark, medium_dir), also=["descr_tipolocal"])
    for name, matrix in matrices.items():
        centroids = np.array(results[name].centres)
        labels = brute_force.nearest_centre(matrix, centroids)[0]
        means = np.array(
            [matrix[labels == cluster].mean(axis=0) for cluster in range(9)]
        )
        cluster, category = labels[has_category], view.category.to_numpy()[has_category]
        normalised_mutual_info = (
            entropy(cluster) + entropy(category) - entropy(cluster, category)
        ) / entropy(category)
        assert results[name].n == len(view)
        assert results[name].inertia == pytest.approx(
            np.square(matrix - centroids[labels]).sum()
        )
        assert results[name].class_information == pytest.approx(normalised_mutual_info)
        assert (brute_force.nearest_centre(matrix, means)[0] == labels).mean() >= 0.95
        assert column(models[name].assign(df), "cluster").tolist() == labels.tolist()
    assert results["context"].silhouette == pytest.approx(
        brute_force.silhouette(matrix, labels), abs=0.005
    )
    assert results["place_time"].class_information > results["place"].class_information


def test_custom_config_is_saved_and_rerun_with_too_few_points_clears_results(
    spark, small_dir, tmp_path
):
    options = [
        "--columns",
        "lat",
        "hour",
        "--scaling",
        "minmax",
        "--indicators",
        "period",
        "-k",
        "3",
    ]
    cli.main(["features", get_incidents_path(small_dir), str(tmp_path), *options])
    results = json.loads((tmp_path / STUDY_RESULTS_FILE).read_text())
    assert results["n_rows"] == len(build_scaled_view(small_dir).view)
    assert results["setups"]["chosen"]["features"][:3] == [
        "lat",
        "hour",
        "period=madrugada",
    ]
    assert np.shape(results["setups"]["chosen"]["centres"]) == (3, 6)
    assert run_feature_study(
        spark,
        get_incidents_path(small_dir),
        str(tmp_path),
        {"hour": Setup(["hour"])},
        k=25,
    ).isEmpty()
    assert load_feature_cluster_models(spark, str(tmp_path)) == {}


def test_missing_feature_columns_raise_before_writing_output(
    spark, small_dir, tmp_path
):
    with pytest.raises(ValueError, match="height, colour"):
        configs = {"odd": Setup(["height"], indicators="colour")}
        run_feature_study(spark, get_incidents_path(small_dir), str(tmp_path), configs)
    assert not list(tmp_path.iterdir())

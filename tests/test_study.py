import csv
import json
import shutil
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pytest

from tests import brute_force
from tests.comparing import run_sql
from tests.making import make_edge_case_tables, write_tables
from wherewhen.models.linear import MajorityBaseline, PriorBaseline
from wherewhen.plans.modelling import compare_models
from wherewhen.queries import (
    features_sql,
    incidents,
    incidents_sql,
    maps_sql,
    scores_sql,
    study,
)
from wherewhen.sources.model_store import load_classifier


@pytest.fixture(scope="module")
def out_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("study")


@pytest.fixture(scope="module")
def stages(spark, small_dir, out_dir):
    return {
        stage.job: stage
        for stage in study.full_study_run(spark, small_dir, str(out_dir)).collect()
    }


def document(out_dir, report_name):
    return json.loads(
        Path(out_dir, "reports", f"{report_name}.json").read_text(encoding="utf-8")
    )


def test_each_stage_reports_output_row_count(stages, small_dir, out_dir):
    summary = run_sql(incidents_sql.DATASET_SUMMARY, small_dir).to_pylist()[0]
    assert document(out_dir, "dataset_summary") == summary
    assert [stage[:3] for stage in stages.values()] == [
        (1, "clean_incidents", summary["n_rows"]),
        (2, "exploration_report", len(run_sql(incidents_sql.CHART_ITEMS, small_dir))),
        (3, "density_map_layers", len(run_sql(maps_sql.DENSITY_LAYERS, small_dir))),
        (4, "class_point_cloud", summary["n_exploratory"]),
        (5, "cluster_analysis", summary["n_exploratory"]),
        (6, "compare_models", 6),
        (7, "scenario_report", 3 * len(run_sql("FROM scenarios", small_dir))),
    ]


def test_clustering_outputs_are_consistent(stages, small_dir, out_dir):
    metrics = document(out_dir, "clustering_metrics")
    best_fit = max(metrics["kmeans"], key=lambda fit: fit["silhouette"])
    assert stages["cluster_analysis"][3:] == (
        str(best_fit["k"]),
        best_fit["silhouette"],
    )
    assert metrics["n_rows"] == stages["cluster_analysis"].n_rows
    assert all(
        Path(out_dir, "reports", path, "_SUCCESS").exists()
        for path in metrics["files"].values()
    )
    assert [fit["min_cluster_size"] for fit in metrics["hdbscan"]] == [100, 250, 500]

    points = (
        run_sql(features_sql.STANDARD_FEATURES, small_dir).to_pandas().to_numpy()[:, 1:]
    )
    (part_file,) = Path(out_dir, "reports", metrics["files"]["profile"]).glob("part-*")
    cluster_sizes = [
        int(row["n"]) for row in csv.DictReader(part_file.read_text().splitlines())
    ]
    assert cluster_sizes == sorted(
        np.bincount(brute_force.nearest_centre(points, metrics["centres"])[0]),
        reverse=True,
    )
    assert len(metrics["dbscan"]) == 6
    for fit in metrics["dbscan"]:
        _, labels = brute_force.dbscan(points, fit["eps"], fit["min_samples"])
        assert (fit["n_clusters"], fit["n_noise"]) == (
            labels.max() + 1,
            (labels < 0).sum(),
        )


def test_model_outputs_are_consistent(spark, stages, small_dir, out_dir):
    metrics = document(out_dir, "model_metrics")
    accuracies = {
        name: scores["accuracy"] for name, scores in metrics["models"].items()
    }
    best_model = max(list(accuracies)[2:], key=accuracies.get)
    assert stages["compare_models"][3:] == (best_model, accuracies[best_model])
    assert load_classifier(spark, f"{out_dir}/models").classes == metrics["classes"]
    for baseline in run_sql(scores_sql.BASELINE_SCORES, small_dir).to_pylist():
        assert metrics["models"][baseline["model"]]["top_3_accuracy"] == pytest.approx(
            baseline["top_3_accuracy"]
        )
    confusion_matrix = spark.read.parquet(
        f"{out_dir}/reports/{metrics['files']['reports']['confusion_matrix']}"
    ).collect()
    assert (
        sum(row.n for row in confusion_matrix if row[0] == row[1]) / metrics["n_test"]
        == accuracies[best_model]
    )


def test_quick_rerun_matches_full_run_and_leaves_other_outputs_unmodified(
    spark, stages, small_dir, out_dir
):
    def get_modification_times():
        folders = (
            "clean",
            "reports/maps",
            "reports/point_clouds",
            "reports/clustering",
        )
        return {
            path: path.stat().st_mtime_ns
            for folder in folders
            for path in Path(out_dir, folder).rglob("*")
        }

    mtimes_before = get_modification_times()
    quick_stages = study.quick_study_run(spark, small_dir, str(out_dir)).collect()
    assert quick_stages == [
        stage for stage in stages.values() if stage.stage in (1, 2, 6, 7)
    ]
    assert get_modification_times() == mtimes_before


def test_single_class_rerun_clears_stale_model_and_reports(
    spark, stages, out_dir, tmp_path
):
    rerun_dir = shutil.copytree(out_dir, tmp_path / "out")
    tables = make_edge_case_tables()
    single_class_table = tables["incidents"].filter(
        pc.field("natureza_apurada") == "ROUBO - OUTROS"
    )
    stages_df = study.quick_study_run(
        spark,
        write_tables(tmp_path, tables | {"incidents": single_class_table}),
        str(rerun_dir),
    )
    assert stages_df.collect()[2:] == [
        (6, "compare_models", 0, None, None),
        (7, "scenario_report", 0, None, None),
    ]
    with pytest.raises(FileNotFoundError, match="No saved model"):
        load_classifier(spark, f"{rerun_dir}/models")
    for report in (
        "classification/class_report",
        "classification/confusion_matrix",
        "scenarios",
    ):
        original_df, rerun_df = (
            spark.read.parquet(f"{folder}/reports/{report}")
            for folder in (out_dir, rerun_dir)
        )
        assert rerun_df.isEmpty() and rerun_df.dtypes == original_df.dtypes


def test_compare_models_applies_options_and_validates_input(spark, small_dir, tmp_path):
    df = incidents.supervised_view(spark, small_dir)
    output_dirs = (f"{tmp_path}/reports", f"{tmp_path}/models")
    learners = {
        "sure": MajorityBaseline(),
        **dict.fromkeys(["barred", "first", "second"], PriorBaseline()),
    }
    leaderboard = compare_models(
        df, *output_dirs, 0.5, "top_2_accuracy", learners, never_select=["barred"]
    ).collect()
    assert [row.model for row in leaderboard if row.is_best] == ["first"]
    assert leaderboard[0].n_test - leaderboard[0].n_train in (0, 1)
    with pytest.raises(ValueError, match="hour_sin, category"):
        compare_models(df.drop("hour_sin", "category"), *output_dirs)
    with pytest.raises(ValueError, match="speed"):
        compare_models(df, *output_dirs, select_by="speed")

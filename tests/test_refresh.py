import json
from pathlib import Path

from tests.comparing import assert_same_table, run_sql
from tests.making import create_clean_reports
from wherewhen.models.linear import PriorBaseline
from wherewhen.plans.answering import build_request_menus
from wherewhen.plans.refresh import run_refresh
from wherewhen.queries.classifiers import refresh_model_from_reports
from wherewhen.queries.preparation_sql import (
    PREPARED_REPORTS,
    SIZES_AND_BASELINES_OF_REFRESH,
)
from wherewhen.sources.model_store import has_classifier, load_classifier

ARCHIVE = [(2020, "A", 60), (2020, "B", 50), (2020, "RARE", 49), (None, "B", 500)]


def refreshed(spark, output_dir, archive, reports, **options):
    layouts = {"new": create_clean_reports(spark, reports)}
    scores_df = run_refresh(
        create_clean_reports(spark, archive),
        layouts,
        str(output_dir),
        learner=PriorBaseline(),
        **options,
    )
    return scores_df.collect(), json.loads(
        Path(output_dir, "reports/refresh_metrics.json").read_text()
    )


def test_refresh_writes_history_and_selects_usable_model(spark, medium_dir, tmp_path):
    result_df = refresh_model_from_reports(spark, medium_dir, str(tmp_path))
    assert_same_table(
        result_df.select(result_df.columns[:5]).toArrow(),
        run_sql(SIZES_AND_BASELINES_OF_REFRESH, medium_dir),
    )
    current, candidate = result_df.collect()
    assert all(
        row.top_2_accuracy > row.accuracy > row.baseline_accuracy + 0.04
        for row in (current, candidate)
    )
    assert candidate.in_use == (candidate.accuracy > current.accuracy) != current.in_use

    expected_keys_sql = f"""SELECT 'incidents' AS source, row_id FROM incidents
        UNION ALL SELECT 'reports_' || layout, row_id FROM ({PREPARED_REPORTS})"""
    history_df = spark.read.parquet(f"{tmp_path}/history")
    assert_same_table(
        history_df.select("source", "row_id").toArrow(),
        run_sql(expected_keys_sql, medium_dir),
    )
    requests_df = spark.read.parquet(f"{medium_dir}/menu_requests.parquet")
    assert not build_request_menus(requests_df, f"{tmp_path}/models").rows.isEmpty()


def test_promotes_only_better_candidate_and_rerun_adds_no_duplicates(spark, tmp_path):
    new_reports = [
        (2023, "RARE", 1),
        (2024, "A", 2),
        (2024, "B", 5),
        (2024, "UNSEEN", 3),
        (2024, None, 9),
    ]
    scores, metrics = refreshed(
        spark, tmp_path, ARCHIVE, [(2023, "B", 11), *new_reports], first_test_year=2024
    )
    assert scores == [
        ("current", 110, 2, 10, 0.2, 0.2, 1 / 3, 0.7, False),
        ("candidate", 171, 3, 10, 0.5, 0.5, 1 / 3, 0.7, True),
    ]
    assert (
        metrics["in_use"] == "candidate"
        and metrics["models"]["current"]["accuracy"] == 0.2
    )
    assert load_classifier(spark, f"{tmp_path}/models").classes == ["A", "B", "RARE"]

    scores, _ = refreshed(spark, tmp_path, ARCHIVE, new_reports, first_test_year=2024)
    assert [row.in_use for row in scores] == [True, False] and scores[
        0
    ].accuracy == scores[1].accuracy
    assert load_classifier(spark, f"{tmp_path}/models").classes == ["A", "B"]
    assert spark.read.parquet(f"{tmp_path}/history").count() == 659 + 20


def test_keeps_current_model_without_test_rows_and_removes_it_with_single_class(
    spark, tmp_path
):
    scores, metrics = refreshed(spark, tmp_path, ARCHIVE, [(2023, "B", 99)])
    assert (
        scores == []
        and metrics["in_use"] == "current"
        and has_classifier(spark, f"{tmp_path}/models")
    )
    scores, metrics = refreshed(
        spark, tmp_path, ARCHIVE[:1], [(2023, "B", 99), (2025, "B", 1)]
    )
    assert (
        scores == []
        and metrics["in_use"] is None
        and not has_classifier(spark, f"{tmp_path}/models")
    )

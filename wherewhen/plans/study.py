"""Run the end-to-end study, from the prepared table to reports, map layers, clusters, a saved model and example menus."""

import logging
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wherewhen.operators.distributions import dataset_summary
from wherewhen.plans.answering import clear_scenario_report, run_scenario_report
from wherewhen.plans.clustering import run_clustering
from wherewhen.plans.exploration import run_class_point_cloud, run_exploration
from wherewhen.plans.maps import run_maps
from wherewhen.plans.modelling import run_model_comparison
from wherewhen.runtime import create_local_dataframe, run_concurrently
from wherewhen.sources.clean_store import load_clean_table
from wherewhen.sources.files import read_json, write_json
from wherewhen.sources.metric_documents import CLUSTERING_DOCUMENT, MODEL_DOCUMENT

log = logging.getLogger(__name__)

STAGE_SCHEMA = "stage int, job string, n_rows bigint, choice string, score double"


class StageResult(NamedTuple):
    """A stage's row count, plus the selected model or k and its score where applicable."""

    stage: int
    job: str
    n_rows: int
    choice: str | None = None
    score: float | None = None


def run_study(
    spark: SparkSession,
    source: str,
    scenarios: DataFrame,
    out_dir: str,
    quick: bool = False,
    splittable: bool = False,
) -> DataFrame:
    """Run the study, write to the `clean`, `reports` and `models` folders of `out_dir`, and return one row per stage.

    All stages read the same stored clean table, and independent stages run concurrently.
    `quick` skips the maps, the point cloud and the clustering, and leaves their existing outputs unchanged.
    Set `splittable` if a CSV source has no multiline fields, so that each file can be split across tasks.
    """
    clean = load_clean_table(
        spark, source, f"{out_dir}/clean", splittable=splittable
    ).rows
    reports = f"{out_dir}/reports"
    models = f"{out_dir}/models"
    stages = [
        partial(_run_summary_stage, clean, reports),
        partial(
            _run_counted_stage, 2, "exploration_report", run_exploration, clean, reports
        ),
        partial(_run_model_and_scenario_stages, clean, scenarios, reports, models),
    ]
    if not quick:
        stages += [
            partial(
                _run_counted_stage,
                3,
                "density_map_layers",
                run_maps,
                clean,
                f"{reports}/maps",
            ),
            partial(
                _run_counted_stage,
                4,
                "class_point_cloud",
                run_class_point_cloud,
                clean,
                reports,
            ),
            partial(_run_clustering_stage, clean, reports),
        ]
    return create_local_dataframe(
        spark,
        sorted(
            result for results in run_concurrently(spark, stages) for result in results
        ),
        STAGE_SCHEMA,
    )


def _run_summary_stage(clean: DataFrame, reports: str) -> list[StageResult]:
    summary = dataset_summary(clean).collect()[0].asDict()
    log.info(
        "Dataset: %s", ", ".join(f"{name} {count:,}" for name, count in summary.items())
    )
    write_json(clean.sparkSession, f"{reports}/dataset_summary.json", summary)
    return [StageResult(1, "clean_incidents", summary["n_rows"])]


def _run_counted_stage(
    stage: int, job: str, run: Callable[..., DataFrame], clean: DataFrame, folder: str
) -> list[StageResult]:
    return [StageResult(stage, job, run(clean.sparkSession, clean, folder).count())]


def _run_clustering_stage(clean: DataFrame, reports: str) -> list[StageResult]:
    n_clustered = sum(
        row.n for row in run_clustering(clean.sparkSession, clean, reports).collect()
    )
    metrics = read_json(clean.sparkSession, f"{reports}/{CLUSTERING_DOCUMENT}")
    k = metrics["chosen_k"]
    return [
        StageResult(
            5, "cluster_analysis", n_clustered, k and str(k), metrics["silhouette"]
        )
    ]


def _run_model_and_scenario_stages(
    clean: DataFrame, scenarios: DataFrame, reports: str, models: str
) -> list[StageResult]:
    spark = clean.sparkSession
    run_model_comparison(spark, clean, reports, models)
    metrics = read_json(spark, f"{reports}/{MODEL_DOCUMENT}")
    best_name = metrics["winner"]
    scores = metrics["models"]
    scenario_report_df = (
        run_scenario_report(scenarios, models, reports)
        if best_name
        else clear_scenario_report(spark, reports)
    )
    return [
        StageResult(
            6,
            "compare_models",
            len(scores),
            best_name,
            best_name and scores[best_name]["accuracy"],
        ),
        StageResult(7, "scenario_report", scenario_report_df.count()),
    ]

"""Model evaluation queries. They use the frequency models' predictions, but apply to any classifier's."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wherewhen.models import evaluation
from wherewhen.models.frequency import (
    GROUP_COLUMNS,
    MODEL_GROUPS,
    FrequencyModels,
    with_groups,
)
from wherewhen.operators.classes import class_sizes, is_one_of
from wherewhen.operators.views import MIN_CLASS_ROWS, exact_view
from wherewhen.queries.classifiers import FIRST_TEST_YEAR
from wherewhen.queries.clusters import cluster_validity_scores
from wherewhen.queries.inputs import clean_rows, resolve_output_folder
from wherewhen.runtime import pin, run_concurrently
from wherewhen.sources import metric_documents

IS_RECENT = f"year >= {FIRST_TEST_YEAR}"


def frequency_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score recent incidents using class frequencies from earlier years: overall, by period, by place, and by both."""
    models, _ = _fit_on_earlier_years(spark, data_dir)
    test_df = (
        with_groups(exact_view(clean_rows(spark, data_dir)))
        .filter(IS_RECENT)
        .filter(is_one_of(models.classes))
    )
    return (
        models.score(test_df)
        .filter("n_basis > 0")
        .select("model", "row_id", "category", "prediction", "probability")
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's accuracy, balanced accuracy, and macro and weighted F1."""
    metrics_df, _ = _compute_metrics(spark, data_dir)
    return metrics_df.select("model", "n", *evaluation.LABEL_METRICS)


def top_k_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's top-2 and top-3 accuracy."""
    metrics_df, _ = _compute_metrics(spark, data_dir)
    return metrics_df.select("model", "n", *evaluation.RANK_METRICS)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix of the `place_time` model."""
    return evaluation.confusion_matrix(
        *_compute_outcomes(spark, data_dir, ["place_time"])
    )


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class precision, recall, F1 and support for the `place_time` model."""
    outcomes_df, _ = _compute_outcomes(spark, data_dir, ["place_time"])
    return evaluation.class_report(outcomes_df)


def select_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best model for each metric and compare it with the baseline."""
    metrics_df, _ = _compute_metrics(spark, data_dir)
    return evaluation.select_model(
        metrics_df, candidates=["time", "place", "place_time"], baseline="prior"
    )


def menu_hit_rate_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the hit rate of a two-option menu with a static baseline menu, by district and period."""
    scored_df, classes = _score_groups(
        spark, data_dir, ["place_time", "prior"], "district"
    )
    return evaluation.menu_hit_rates(
        scored_df,
        classes,
        ("district", "period"),
        "place_time",
        "prior",
        weight="count",
    )


def metrics_json_roundtrip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write clustering and model metrics as nested JSON, and read them back as one DataFrame."""
    reports_dir = f"{resolve_output_folder(spark, out_dir)}/reports"

    def publish_clustering_metrics() -> None:
        metrics_per_k = [
            row.asDict() for row in cluster_validity_scores(spark, data_dir).collect()
        ]
        metric_documents.write_clustering_metrics(spark, reports_dir, metrics_per_k)

    def publish_model_metrics() -> None:
        metrics_df, classes = _compute_metrics(spark, data_dir)
        model_metrics = {
            row.model: {name: row[name] for name in evaluation.METRICS}
            for row in sorted(metrics_df.collect())
        }
        metric_documents.write_model_metrics(spark, reports_dir, classes, model_metrics)

    run_concurrently(spark, [publish_clustering_metrics, publish_model_metrics])
    return metric_documents.read_metrics(spark, reports_dir)


def count_supervised_groups(
    spark: SparkSession, data_dir: str, *group_by: str
) -> tuple[DataFrame, list[str]]:
    """Return checkpointed counts of supervised rows per cell, period, class and `group_by`, and the class labels."""
    incidents_df = with_groups(exact_view(clean_rows(spark, data_dir)))
    counts_df = pin(
        incidents_df.groupBy(*GROUP_COLUMNS, "category", *map(F.expr, group_by)).count()
    )
    classes = list(class_sizes(counts_df, weight="count", min_rows=MIN_CLASS_ROWS))
    return counts_df.filter(is_one_of(classes)), classes


def _fit_on_earlier_years(
    spark: SparkSession, data_dir: str, *group_by: str
) -> tuple[FrequencyModels, DataFrame]:
    counts_df, classes = count_supervised_groups(
        spark, data_dir, f"{IS_RECENT} AS is_recent", *group_by
    )
    return FrequencyModels.fit(
        counts_df.filter("NOT is_recent"), classes, weight="count"
    ), counts_df.filter("is_recent")


def _score_groups(
    spark: SparkSession, data_dir: str, model_names: list[str], *group_by: str
) -> tuple[DataFrame, Sequence[str]]:
    """Score the aggregated test set, since rows with the same group and class get identical scores."""
    models, test_counts_df = _fit_on_earlier_years(spark, data_dir, *group_by)
    return (
        models.score(test_counts_df, model_names).filter("n_basis > 0"),
        models.classes,
    )


def _compute_outcomes(
    spark: SparkSession, data_dir: str, model_names: list[str]
) -> tuple[DataFrame, Sequence[str]]:
    scored_df, classes = _score_groups(spark, data_dir, model_names)
    return (
        evaluation.count_outcomes(scored_df, classes, by=["model"], weight="count"),
        classes,
    )


def _compute_metrics(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Sequence[str]]:
    outcomes_df, classes = _compute_outcomes(spark, data_dir, list(MODEL_GROUPS))
    return evaluation.metrics(outcomes_df, by=["model"]), classes

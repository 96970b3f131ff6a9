"""Queries that train, compare and validate classifiers that predict incident class from location and hour."""

from pyspark.sql import DataFrame, SparkSession

from wherewhen.models.classifier import Classifier, TrainingSet
from wherewhen.operators.classes import class_sizes
from wherewhen.operators.sampling import TrainTestSplit, stratified_split
from wherewhen.operators.views import (
    MIN_CLASS_ROWS,
    exact_view,
    materialize_supervised_view,
)
from wherewhen.plans import modelling
from wherewhen.plans.calibration import run_calibration
from wherewhen.plans.refresh import run_refresh
from wherewhen.queries.inputs import (
    clean_rows,
    get_incidents_path,
    resolve_output_folder,
    read_report_layouts,
)
from wherewhen.runtime import create_local_dataframe, repartition_to_cores
from wherewhen.settings import FEATURES
from wherewhen.sources.model_store import (
    load_classifier,
    save_classifier,
    invalidate_classifier,
)
from wherewhen.sources.tables import read_table

# Temporal validation trains on the years before this one.
FIRST_TEST_YEAR = 2021

SCORED_SCHEMA = "row_id bigint, category string, is_test boolean, prediction string, probability array<double>"


def compare_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train six classifiers, compare them on a holdout set, and save the best."""
    output_dir = resolve_output_folder(spark, out_dir)
    return modelling.run_model_comparison(
        spark,
        get_incidents_path(data_dir),
        f"{output_dir}/reports",
        f"{output_dir}/models",
    )


def baseline_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the two baselines, which ignore location and hour and which trained models should outperform."""
    class_counts = class_sizes(
        exact_view(clean_rows(spark, data_dir)), min_rows=MIN_CLASS_ROWS
    )
    return modelling.score_baselines(spark, class_counts)


def train_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic regression and return class probabilities for every row of the supervised view."""
    return _train_and_score(spark, data_dir, "logistic_regression")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a 100-tree random forest and return class probabilities for every row of the supervised view."""
    return _train_and_score(spark, data_dir, "random_forest")


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train gradient-boosted trees and return class probabilities for every row of the supervised view."""
    return _train_and_score(spark, data_dir, "boosted_trees")


def train_boosted_trees_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and score boosted trees with balanced class weights, to show the trade-off of upweighting rare classes."""
    return _train_and_score(spark, data_dir, "boosted_trees_balanced")


def calibrate_class_probabilities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the class-balanced model's raw and calibrated probabilities for every row of the supervised view."""
    supervised_df = materialize_supervised_view(clean_rows(spark, data_dir), *FEATURES)
    output_dir = resolve_output_folder(spark, out_dir)
    return run_calibration(
        supervised_df, f"{output_dir}/reports", f"{output_dir}/models"
    )


def model_save_and_reload(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save and reload a random forest, and return per-class counts of rows, predictions and rows whose scores changed."""
    split = _load_train_test_split(spark, data_dir)
    models_dir = f"{resolve_output_folder(spark, out_dir)}/models"
    if (trained_model := _train_classifier(split, "random_forest")) is None:
        return create_local_dataframe(
            spark,
            [],
            "label int, category string, n_rows bigint, n_predicted bigint, n_changed bigint",
        )
    save_classifier(spark, trained_model, models_dir)
    loaded_model = load_classifier(spark, models_dir)
    original_scores_df = trained_model.score(
        repartition_to_cores(split.rows)
    ).withColumnsRenamed({"probability": "shares", "prediction": "guess"})
    changed_expr = "guess != prediction OR array_max(zip_with(shares, probability, (a, b) -> abs(a - b))) > 1e-12"
    unpivoted_df = loaded_model.score(original_scores_df).selectExpr(
        f"stack(2, category, 1, 0, int({changed_expr}), prediction, 0, 1, 0) AS (category, n_rows, n_predicted, n_changed)"
    )
    counts_df = unpivoted_df.groupBy("category").sum().toDF(*unpivoted_df.columns)
    labels_df = create_local_dataframe(
        spark, enumerate(loaded_model.classes), "label int, category string"
    )
    return labels_df.join(counts_df, "category").select("label", *unpivoted_df.columns)


def hour_feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the study's main question: whether adding hour features to location improves class prediction."""
    return modelling.run_feature_ablation(_load_train_test_split(spark, data_dir))


def temporal_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on earlier years and evaluate it on each later month to check that its gain persists."""
    supervised_df = materialize_supervised_view(
        clean_rows(spark, data_dir), *FEATURES, "year", "occurred_at"
    )
    return modelling.run_temporal_validation(supervised_df, FIRST_TEST_YEAR)


def refresh_model_from_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append landed reports to the archive, retrain the random forest, and save it if it beats the archive-only model."""
    archive_df = read_table(spark, data_dir, "incidents")
    return run_refresh(
        archive_df,
        read_report_layouts(spark, data_dir),
        resolve_output_folder(spark, out_dir),
    )


def train_and_save_forest(spark: SparkSession, data_dir: str, models_dir: str) -> bool:
    """Train and save a random forest for serving. With fewer than two classes, invalidate any saved model and return False."""
    if forest := _train_classifier(
        _load_train_test_split(spark, data_dir), "random_forest"
    ):
        save_classifier(spark, forest, models_dir)
    else:
        invalidate_classifier(spark, models_dir)
    return forest is not None


def _load_train_test_split(spark: SparkSession, data_dir: str) -> TrainTestSplit:
    return stratified_split(
        materialize_supervised_view(clean_rows(spark, data_dir), *FEATURES)
    )


def _train_classifier(split: TrainTestSplit, model: str) -> Classifier | None:
    if len(split.classes) < 2:
        return None
    return TrainingSet.of(split.train, split.train_sizes).fit(modelling.LEARNERS[model])


def _train_and_score(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    split = _load_train_test_split(spark, data_dir)
    if (classifier := _train_classifier(split, model)) is None:
        return create_local_dataframe(spark, [], SCORED_SCHEMA)
    return classifier.score(repartition_to_cores(split.rows)).select(
        "row_id", "category", "is_test", "prediction", "probability"
    )

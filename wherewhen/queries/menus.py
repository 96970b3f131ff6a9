"""Queries that validate requests, rank their predicted classes, and generate their phone menus."""

from pyspark.sql import DataFrame, SparkSession

from wherewhen.models import menus
from wherewhen.models.frequency import FrequencyModels
from wherewhen.operators.requests import accepted_requests
from wherewhen.plans import answering
from wherewhen.queries.classifiers import train_and_save_forest
from wherewhen.queries.inputs import (
    load_validated_requests,
    clean_rows,
    resolve_output_folder,
)
from wherewhen.queries.scores import count_supervised_groups
from wherewhen.runtime import create_local_dataframe
from wherewhen.sources.tables import read_table


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's hour and a status indicating whether it can be scored."""
    return load_validated_requests(spark, data_dir).select(
        "request_id", "hour", "status"
    )


def spoken_class_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spoken phone menu label for each class."""
    return menus.spoken_labels(clean_rows(spark, data_dir))


def rank_request_classes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a random forest, then return the top three predicted classes for each request."""
    models_dir = f"{resolve_output_folder(spark, out_dir)}/models"
    if not train_and_save_forest(spark, data_dir, models_dir):
        return create_local_dataframe(spark, [], answering.RANKING_SCHEMA)
    return answering.rank_requests(
        read_table(spark, data_dir, "menu_requests"), models_dir
    ).rows


def request_menus(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a random forest, then return the phone menu for each request."""
    models_dir = f"{resolve_output_folder(spark, out_dir)}/models"
    if not train_and_save_forest(spark, data_dir, models_dir):
        return create_local_dataframe(spark, [], answering.MENU_SCHEMA)
    return answering.build_request_menus(
        read_table(spark, data_dir, "menu_requests"), models_dir
    ).rows


def scenario_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the top three predicted classes and the phone menu for each scenario (a named location and hour)."""
    output_dir = resolve_output_folder(spark, out_dir)
    if not train_and_save_forest(spark, data_dir, f"{output_dir}/models"):
        return answering.clear_scenario_report(spark, f"{output_dir}/reports")
    scenarios_df = read_table(spark, data_dir, "scenarios")
    return answering.run_scenario_report(
        scenarios_df, f"{output_dir}/models", f"{output_dir}/reports"
    )


def frequency_request_menus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's class ranking and menu, based on historical frequencies for its location and period."""
    menus_df = menus.frequency_menus(
        accepted_requests(load_validated_requests(spark, data_dir)),
        fit_frequency_models(spark, data_dir),
    )
    return menus_df.filter("n_basis > 0").select(
        "request_id", "n_basis", "top_classes", "top_probabilities", "menu"
    )


def fit_frequency_models(spark: SparkSession, data_dir: str) -> FrequencyModels:
    """Fit the frequency models on all supervised rows."""
    return FrequencyModels.fit(
        *count_supervised_groups(spark, data_dir), weight="count"
    )

"""Streaming queries that process all available input and return the updated sink table.

Rerunning a query with the same `out_dir` processes only the files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from wherewhen.operators.cleaning import CLEAN_COLUMNS, REQUIRED_COLUMNS
from wherewhen.queries.classifiers import train_and_save_forest
from wherewhen.queries.inputs import get_incidents_path, resolve_output_folder
from wherewhen.queries.menus import fit_frequency_models
from wherewhen.runtime import require_columns
from wherewhen.sources.model_store import has_classifier
from wherewhen.sources.tables import (
    PREPARED_SCHEMA,
    REQUEST_SCHEMA,
    WORKBOOK_SCHEMA,
    read_table,
    get_table_path,
)
from wherewhen.streaming import incidents, requests, workbooks
from wherewhen.streaming.sinks import read_stream


def clean_incident_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean new prepared incidents, append them to the stored clean table, and return that table."""
    sink_dir = f"{resolve_output_folder(spark, out_dir)}/clean_stream"
    incidents.start_clean_table_stream(
        _read_incident_stream(spark, data_dir), sink_dir
    ).awaitTermination()
    return incidents.read_clean_table(spark, sink_dir).selectExpr(
        "row_id", *CLEAN_COLUMNS
    )


def period_density_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update and return the heatmap counts per period of day."""
    sink_dir = f"{resolve_output_folder(spark, out_dir)}/period_density"
    incidents.start_period_density_stream(
        _read_incident_stream(spark, data_dir), sink_dir
    ).awaitTermination()
    return incidents.get_period_density_table(sink_dir).read(spark)


def score_request_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score incoming requests with the saved random forest and return their menus. Train only if no model exists."""
    out_dir = resolve_output_folder(spark, out_dir)
    models_dir = f"{out_dir}/models"
    sink_dir = f"{out_dir}/menus"
    if has_classifier(spark, models_dir) or train_and_save_forest(
        spark, data_dir, models_dir
    ):
        requests.start_request_scoring_stream(
            _read_request_stream(spark, data_dir), models_dir, sink_dir
        ).awaitTermination()
    return requests.get_menu_table(sink_dir).read(spark)


def menu_offers_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update and return hourly counts of the top-ranked menu class and of rejected requests."""
    sink_dir = f"{resolve_output_folder(spark, out_dir)}/menu_offers"
    models = fit_frequency_models(spark, data_dir)
    requests.start_offer_count_stream(
        _read_request_stream(spark, data_dir), models, sink_dir
    ).awaitTermination()
    return requests.get_offer_count_table(sink_dir).read(spark)


def ingest_workbook_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest rows from new workbooks and return the file ingestion ledger."""
    sink_dir = f"{resolve_output_folder(spark, out_dir)}/workbook_stream"
    workbooks_df = read_stream(
        spark, get_table_path(data_dir, "workbooks"), WORKBOOK_SCHEMA
    )
    workbooks.start_workbook_ingestion(workbooks_df, sink_dir).awaitTermination()
    return workbooks.get_ledger_table(sink_dir).read(spark)


def _read_incident_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    # Validate first: with an explicit schema, a missing column would silently be read as null.
    require_columns(read_table(spark, data_dir, "incidents"), REQUIRED_COLUMNS)
    return read_stream(spark, get_incidents_path(data_dir), PREPARED_SCHEMA)


def _read_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(spark, get_table_path(data_dir, "menu_requests"), REQUEST_SCHEMA)

"""Queries that run the study pipeline end to end."""

from pyspark.sql import DataFrame, SparkSession

from wherewhen.plans.study import run_study
from wherewhen.queries.inputs import get_incidents_path, resolve_output_folder
from wherewhen.sources.tables import read_table


def full_study_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all seven stages of the study and return a summary of each stage's outputs and selections."""
    scenarios_df = read_table(spark, data_dir, "scenarios")
    return run_study(
        spark,
        get_incidents_path(data_dir),
        scenarios_df,
        resolve_output_folder(spark, out_dir),
    )


def quick_study_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the charts, the saved model and the example menus, skipping maps and clustering."""
    scenarios_df = read_table(spark, data_dir, "scenarios")
    return run_study(
        spark,
        get_incidents_path(data_dir),
        scenarios_df,
        resolve_output_folder(spark, out_dir),
        quick=True,
    )

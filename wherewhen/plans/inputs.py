"""Input loading for the analysis jobs."""

from pyspark.sql import DataFrame, SparkSession

from wherewhen.runtime import pin
from wherewhen.sources.clean_store import load_clean_table

# Clean table columns used by the chart, map, clustering and modelling jobs.
ANALYSED_COLUMNS = (
    "row_id",
    "lat",
    "lon",
    "geo_valid",
    "hour",
    "has_exact_hour",
    "reported_period",
    "category",
)


def resolve_clean_table(
    spark: SparkSession, source: str | DataFrame, read_once: bool = False
) -> DataFrame:
    """Return `source` if it is already a DataFrame, otherwise load the clean table for the prepared table at that path.

    Unless `read_once` is set, the analysed columns are materialized so the text is parsed only once.
    """
    if isinstance(source, DataFrame):
        return source
    clean_df = load_clean_table(spark, source).rows
    return clean_df if read_once else pin(clean_df.selectExpr(*ANALYSED_COLUMNS))

"""Streaming jobs that update the clean table and heat-map counts from prepared incidents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wherewhen.operators.cleaning import clean
from wherewhen.operators.density import with_cells
from wherewhen.operators.views import exploratory_view
from wherewhen.plans.maps import GRIDS
from wherewhen.streaming.sinks import AVAILABLE_NOW_TRIGGER, AppendTable, Trigger, start

PERIOD_CELL_KEYS = ("period", "cell_y", "cell_x")


def start_clean_table_stream(
    prepared_df: DataFrame, output_dir: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Clean and append a stream of prepared incidents, keeping source columns. Invalid values never fail the query."""
    return start(
        clean(prepared_df)
        .writeStream.format("parquet")
        .option("path", f"{output_dir}/rows"),
        output_dir,
        trigger,
    )


def read_clean_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the rows committed by `start_clean_table_stream`."""
    return spark.read.parquet(f"{output_dir}/rows")


def start_period_density_stream(
    prepared_df: DataFrame, output_dir: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Count a stream of prepared incidents by period and grid cell. State size is bounded by the city's grid."""
    cells_df = with_cells(
        exploratory_view(clean(prepared_df)), GRIDS["density_by_period"].step
    )
    counts_df = cells_df.groupBy(*PERIOD_CELL_KEYS).agg(
        F.expr("count(*) AS n"), F.expr("count_if(hour_imputed) AS n_imputed")
    )
    upsert = get_period_density_table(output_dir).append
    return start(
        counts_df.writeStream.outputMode("update").foreachBatch(upsert),
        output_dir,
        trigger,
    )


def get_period_density_table(output_dir: str) -> AppendTable:
    """Return the table written by `start_period_density_stream`, with counts for every non-empty grid cell."""
    schema = "period string, cell_y bigint, cell_x bigint, n bigint, n_imputed bigint"
    return AppendTable(f"{output_dir}/counts", schema, PERIOD_CELL_KEYS)

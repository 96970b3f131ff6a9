"""Jobs that build the tables for the exploratory charts and the 3D point cloud."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from wherewhen.operators import distributions
from wherewhen.operators.classes import group_infrequent_classes, top_classes
from wherewhen.operators.density import hex_density
from wherewhen.operators.sampling import exact_sample
from wherewhen.operators.scaling import scale_to_unit_cube
from wherewhen.operators.views import exact_view, exploratory_view
from wherewhen.plans.inputs import resolve_clean_table
from wherewhen.runtime import pin, run_concurrently
from wherewhen.settings import SEED
from wherewhen.sources.tables import write_table

MAX_CHART_CLASSES = 15
SCATTER_SAMPLE_SIZE = 40_000
POINT_CLOUD_SAMPLE_SIZE = 12_000
POINT_CLOUD_MAX_CLASSES = 8

# SQL expressions that map each chart's table to the overview's (item, n, ratio) columns.
OVERVIEW_CHARTS = {
    "class_counts": ("category", "n", "NULL"),
    "top_classes": ("category", "n", "NULL"),
    "class_imbalance": ("'all'", "n_classes", "ratio"),
    "hour_histogram": ("lpad(hour, 2, '0')", "n", "NULL"),
    "period_histogram": ("period", "n", "NULL"),
    "hourly_signature": ("category || '|' || lpad(hour, 2, '0')", "n", "share"),
    "hex_density": ("hex_x || '|' || hex_y", "n", "NULL"),
    "scatter_sample": ("'all'", "count(*)", "NULL"),
}


def run_exploration(
    spark: SparkSession, source: str | DataFrame, reports_dir: str, seed: int = SEED
) -> DataFrame:
    """Write one table per chart under `charts` and return an overview with columns (chart, item, n, ratio).

    The first six charts share a single aggregation by class, hour and flags.
    """
    clean_df = resolve_clean_table(spark, source)
    counts_df = pin(
        clean_df.groupBy(
            "category", "hour", "reported_period", "geo_valid", "has_exact_hour"
        ).count()
    )
    exploratory_df = exploratory_view(clean_df)
    chart_builders = {
        "class_counts": lambda: distributions.class_counts(counts_df, "count"),
        "top_classes": lambda: top_classes(counts_df, MAX_CHART_CLASSES, "count"),
        "class_imbalance": lambda: distributions.class_imbalance(counts_df, "count"),
        "hour_histogram": lambda: distributions.hour_histogram(
            exact_view(counts_df), "count"
        ),
        "period_histogram": lambda: distributions.period_histogram(
            exploratory_view(counts_df), "count"
        ),
        "hourly_signature": lambda: distributions.hourly_signature(
            exact_view(counts_df), weight="count"
        ),
        "hex_density": lambda: hex_density(exploratory_df),
        "scatter_sample": lambda: exact_sample(
            exploratory_df.select("row_id", "lat", "lon"), SCATTER_SAMPLE_SIZE, seed
        ),
    }

    def write_chart_table(chart: str) -> DataFrame:
        item, n, ratio = OVERVIEW_CHARTS[chart]
        chart_df = write_table(chart_builders[chart](), f"{reports_dir}/charts/{chart}")
        return chart_df.selectExpr(
            f"'{chart}' AS chart",
            f"{item} AS item",
            f"{n} AS n",
            f"double({ratio}) AS ratio",
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, [partial(write_chart_table, chart) for chart in chart_builders]
        ),
    )


def sample_point_cloud(
    df: DataFrame,
    colour_col: str,
    size: int = POINT_CLOUD_SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Sample points for a 3D plot coloured by `colour_col`, with coordinates scaled to the sample's range."""
    sample_df = pin(
        exact_sample(df.select("row_id", colour_col, "lat", "lon", "hour"), size, seed)
    )
    return scale_to_unit_cube(sample_df).drop("lat", "lon", "hour")


def run_class_point_cloud(
    spark: SparkSession, source: str | DataFrame, reports_dir: str, seed: int = SEED
) -> DataFrame:
    """Write and return the point cloud of location and hour, coloured by class."""
    exploratory_df = exploratory_view(resolve_clean_table(spark, source))
    plot_class, _ = group_infrequent_classes(
        exploratory_df, POINT_CLOUD_MAX_CLASSES, "OUTROS"
    )
    point_cloud_df = sample_point_cloud(
        exploratory_df.withColumn("plot_class", plot_class), "plot_class", seed=seed
    )
    return write_table(point_cloud_df, f"{reports_dir}/point_clouds/classes")

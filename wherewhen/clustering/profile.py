"""Cluster summary statistics and map layers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wherewhen.functions.clock import period_label, period_of
from wherewhen.operators.sampling import exact_sample
from wherewhen.runtime import pin
from wherewhen.settings import PERIODS, SEED

NUM_TOP_CLASSES = 3


def cluster_profile(members_df: DataFrame) -> DataFrame:
    """Return each cluster's size, centroid, mean and median hour, most frequent period and top classes.

    The mean hour is arithmetic, not circular, so hours 23 and 1 average to 12. Rows are pre-aggregated
    by cluster, hour and class, which gives an exact median without sorting them.
    """
    agg_exprs = map(F.expr, ["count(*) AS n", "sum(lat) AS lat", "sum(lon) AS lon"])
    counts_df = pin(members_df.groupBy("cluster", "hour", "category").agg(*agg_exprs))
    period_structs = [
        f"struct(-sum(IF(period = '{period.name}', n, 0)) AS fewer, '{period.name}' AS name)"
        for period in PERIODS
    ]
    stats_df = (
        counts_df.withColumn("period", period_of(F.col("hour")))
        .groupBy("cluster")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("bround(sum(lat) / sum(n), 5) AS lat_centre"),
            F.expr("bround(sum(lon) / sum(n), 5) AS lon_centre"),
            F.expr("bround(sum(hour * n) / sum(n), 1) AS hour_mean"),
            F.expr("percentile(hour, 0.5, n) AS hour_median"),
            period_label(F.expr(f"least({', '.join(period_structs)}).name")).alias(
                "period_label"
            ),
        )
    )
    profile_df = stats_df.join(_get_top_classes(counts_df), "cluster", "left")
    return profile_df.withColumn(
        "total", counts_df.selectExpr("sum(n)").scalar()
    ).selectExpr(
        "cluster",
        "n",
        "bround(100 * n / total, 2) AS pct",
        "lat_centre",
        "lon_centre",
        "hour_mean",
        "hour_median",
        "period_label",
        "coalesce(top_classes, '') AS top_classes",
    )


def cluster_map_layer(
    members_df: DataFrame, profile_df: DataFrame, sample_size: int, seed: int = SEED
) -> DataFrame:
    """Return sampled members as rows of kind `point`, plus one `centre` row per cluster with its profile."""
    sample_df = exact_sample(
        members_df.select("row_id", "cluster", "lat", "lon"), sample_size, seed
    )
    centres_df = profile_df.selectExpr(
        "'centre' AS kind",
        "bigint(cluster) AS id",
        "cluster",
        "lat_centre AS lat",
        "lon_centre AS lon",
        "n",
        "pct",
        "hour_mean",
        "period_label",
        "top_classes",
    )
    return centres_df.unionByName(
        sample_df.selectExpr(
            "'point' AS kind", "row_id AS id", "cluster", "lat", "lon"
        ),
        allowMissingColumns=True,
    )


def _get_top_classes(counts_df: DataFrame) -> DataFrame:
    class_counts_df = (
        counts_df.filter("category IS NOT NULL")
        .groupBy("cluster", "category")
        .agg(F.expr("sum(n) AS n"))
    )
    ranked_df = class_counts_df.selectExpr(
        "cluster",
        "row_number() OVER (PARTITION BY cluster ORDER BY n DESC, category) AS place",
        "category || ' (' || n || ')' AS text",
    )
    top_classes_col = F.expr(
        "array_join(sort_array(collect_list(struct(place, text))).text, '; ') AS top_classes"
    )
    return (
        ranked_df.filter(f"place <= {NUM_TOP_CLASSES}")
        .groupBy("cluster")
        .agg(top_classes_col)
    )

"""Counts by class, hour and period. Each uses one scan with partial aggregation, so hot keys add no cost.

For pre-aggregated input, `weight` names the count column.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wherewhen.functions.clock import HOURS
from wherewhen.functions.geo import in_box
from wherewhen.operators.classes import count_by_class, rank_top_classes
from wherewhen.operators.ordering import POSITION, number_rows
from wherewhen.operators.views import MIN_CLASS_ROWS, best_hour
from wherewhen.runtime import create_local_dataframe
from wherewhen.settings import FOCUS_BOX, PERIODS, BoundingBox

SIGNATURE_CLASSES = 12


def dataset_summary(
    clean_df: DataFrame, min_class_rows: int = MIN_CLASS_ROWS
) -> DataFrame:
    """Return a single-row summary of the row and class counts in each view."""
    per_class_df = (
        clean_df.withColumn("hour", best_hour())
        .groupBy("category")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("count_if(geo_valid) AS located"),
            F.expr("count_if(has_exact_hour) AS timed"),
            F.expr("count_if(geo_valid AND has_exact_hour) AS exact"),
            F.expr("count_if(geo_valid AND hour IS NOT NULL) AS explorable"),
        )
    )
    is_trainable = f"category IS NOT NULL AND exact >= {max(min_class_rows, 1)}"
    return per_class_df.selectExpr(
        "coalesce(sum(n), 0) AS n_rows",
        "coalesce(sum(located), 0) AS n_geo_valid",
        "coalesce(sum(timed), 0) AS n_exact_hour",
        f"coalesce(sum(IF({is_trainable}, exact, 0)), 0) AS n_supervised",
        f"count_if({is_trainable}) AS n_supervised_classes",
        "coalesce(sum(explorable), 0) AS n_exploratory",
        "coalesce(sum(explorable - exact), 0) AS n_imputed",
        "count(category) AS n_classes",
    )


def class_counts(df: DataFrame, weight: str = "1") -> DataFrame:
    """Return (category, n, share, rank) for every class, with no limit on cardinality."""
    ranked_df = number_rows(count_by_class(df, weight), F.desc("n"), "category").rows
    total = ranked_df.selectExpr("sum(n)").scalar()
    return ranked_df.select(
        "category",
        "n",
        (F.col("n") / total).alias("share"),
        F.expr(f"int({POSITION} + 1) AS rank"),
    )


def class_imbalance(df: DataFrame, weight: str = "1") -> DataFrame:
    """Return the largest and smallest classes and their size ratio. The result is empty if there are no classes."""
    summary_df = count_by_class(df, weight).selectExpr(
        "count(*) AS n_classes",
        "min(struct(-n, category)).category AS largest_class",
        "max(n) AS largest_n",
        "min(struct(n, category)).category AS smallest_class",
        "min(n) AS smallest_n",
        "max(n) / min(n) AS ratio",
    )
    return summary_df.filter("n_classes > 0")


def count_over_domain(
    df: DataFrame, domain_df: DataFrame, key: str, weight: str = "1"
) -> DataFrame:
    """Left join the per-key row counts of `df` onto `domain_df` as `n`, using 0 for missing keys."""
    counts_df = df.groupBy(key).agg(F.expr(f"sum({weight}) AS n"))
    return domain_df.join(counts_df, key, "left").selectExpr(
        *domain_df.columns, "coalesce(n, 0) AS n"
    )


def hour_histogram(df: DataFrame, weight: str = "1") -> DataFrame:
    """Return (hour, n) for all 24 hours."""
    return count_over_domain(
        df,
        create_local_dataframe(df.sparkSession, zip(HOURS), "hour int"),
        "hour",
        weight,
    )


def period_histogram(df: DataFrame, weight: str = "1") -> DataFrame:
    """Return (period, position, label, n) for all four periods."""
    periods = [
        (period.name, position, period.label)
        for position, period in enumerate(PERIODS, 1)
    ]
    domain_df = create_local_dataframe(
        df.sparkSession, periods, "period string, position int, label string"
    )
    return count_over_domain(df, domain_df, "period", weight)


def hourly_signature(
    df: DataFrame, top: int = SIGNATURE_CLASSES, weight: str = "1"
) -> DataFrame:
    """Return the hourly distribution of the `top` most frequent classes as (category, hour, class_rank, n, share)."""
    classes_df = _hourly_counts(df, top, weight).withColumnRenamed("n", "total")
    hourly_df = classes_df.selectExpr("*", "posexplode(hourly) AS (hour, n)")
    return hourly_df.selectExpr(
        "category", "hour", "class_rank", "n", "n / total AS share"
    )


def hourly_signature_wide(df: DataFrame, top: int = SIGNATURE_CLASSES) -> DataFrame:
    """Return the `hourly_signature` shares in wide format: one row per class, with columns `h00` to `h23`."""
    share_exprs = [f"hourly[{hour}] / n AS h{hour:02d}" for hour in HOURS]
    return _hourly_counts(df, top).selectExpr(
        "category", "class_rank", "n", *share_exprs
    )


def region_counts(points_df: DataFrame, box: BoundingBox = FOCUS_BOX) -> DataFrame:
    """Return (region, n, share) for points inside and outside the bounding box."""
    flags_df = points_df.select(in_box(F.col("lat"), F.col("lon"), box).alias("inside"))
    totals_df = flags_df.selectExpr("count_if(inside) AS inside", "count(*) AS total")
    regions_df = totals_df.selectExpr(
        "stack(2, 'inside', inside, 'outside', total - inside) AS (region, n)", "total"
    )
    return regions_df.selectExpr("region", "n", "try_divide(n, total) AS share")


def _hourly_counts(df: DataFrame, top: int, weight: str = "1") -> DataFrame:
    hourly_sums = ", ".join(f"sum(IF(hour = {hour}, {weight}, 0))" for hour in HOURS)
    grouped = df.filter("category IS NOT NULL").groupBy("category")
    return rank_top_classes(
        grouped.agg(
            F.expr(f"sum({weight}) AS n"), F.expr(f"array({hourly_sums}) AS hourly")
        ),
        top,
    )

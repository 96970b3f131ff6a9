"""Measure the stability of space-time clusters across random initialisations.

k-means always returns k clusters. A cluster recovered in every independent fit reflects structure in the
data, while one with a `recovery` below about 0.6 is more likely an artefact of the initialisation.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wherewhen.clustering.agreement import (
    adjusted_rand_index,
    max_jaccard_overlaps,
    compute_contingency_tables,
)
from wherewhen.clustering.kmeans import PointCloud
from wherewhen.clustering.profile import cluster_profile
from wherewhen.functions.basics import collection_literal
from wherewhen.operators.scaling import STANDARD_FEATURES
from wherewhen.plans.clustering import SpaceTimeClusters, scaled_points, write_profile
from wherewhen.plans.inputs import resolve_clean_table
from wherewhen.runtime import create_local_dataframe
from wherewhen.settings import SEED
from wherewhen.sources.tables import write_table

SEEDS = range(SEED, SEED + 5)
OUTPUTS = {"fits": "clustering/stability", "profile": "clustering/stable_profile.csv"}

FIT_SCHEMA = """seed int, centres array<array<double>>, sizes array<bigint>, inertia double, is_best boolean,
    agreement array<double>, recovery array<double>"""


class FitComparison(NamedTuple):
    """A k-means fit with its `agreement` against every fit, in seed order, and its per-cluster `recovery`."""

    seed: int
    centres: list[list[float]]
    sizes: list[int]
    inertia: float
    is_best: bool
    agreement: list[float]
    recovery: list[float]


def run_stability(
    spark: SparkSession,
    source: str | DataFrame,
    reports_dir: str,
    k: int = 9,
    seeds: Sequence[int] = SEEDS,
) -> DataFrame:
    """Compare one fit per seed, write the fits and the best fit's profile with recovery scores, and return the fits."""
    points_df, scaler = scaled_points(
        resolve_clean_table(spark, source, read_once=True), "category"
    )
    with PointCloud.of(points_df, STANDARD_FEATURES) as cloud:
        fits = compare_fits(cloud, k, seeds)
    centres, recovery = next(
        ((fit.centres, fit.recovery) for fit in fits if fit.is_best), ([], [])
    )
    profile_df = cluster_profile(SpaceTimeClusters(scaler, centres).assign(points_df))
    profile_df = profile_df.withColumn(
        "recovery", F.get(collection_literal(recovery, "array<double>"), "cluster")
    )
    write_profile(profile_df, f"{reports_dir}/{OUTPUTS['profile']}")
    return write_table(
        create_local_dataframe(spark, fits, FIT_SCHEMA).coalesce(1),
        f"{reports_dir}/{OUTPUTS['fits']}",
    )


def compare_fits(
    cloud: PointCloud, k: int, seeds: Sequence[int]
) -> list[FitComparison]:
    """Fit k-means from one random initialisation per seed, sharing passes over the data, and compare the fits.

    Agreement is the adjusted Rand index. A cluster's recovery is its maximum Jaccard overlap in another fit, averaged
    over the other fits. The best fit has the lowest inertia, with ties broken by the lowest seed. The result is empty
    if there are fewer than k distinct points.
    """
    if len(seeds := sorted(set(seeds))) < 2:
        raise ValueError("Comparing fits needs at least two different seeds")
    if not cloud.has_distinct(k):
        return []
    fits = cloud.fit_each([(0, k, [seed]) for seed in seeds])
    best_index = np.argmin([fit.rounded_inertia for fit in fits])
    comparisons = []
    for index, (fit, contingency_tables) in enumerate(
        zip(fits, compute_contingency_tables(cloud, [fit.centres for fit in fits]))
    ):
        agreement = [adjusted_rand_index(table) for table in contingency_tables]
        recovery = np.mean(
            [
                max_jaccard_overlaps(table)
                for table in np.delete(contingency_tables, index, axis=0)
            ],
            axis=0,
        )
        fit_summary = fit.centres.tolist(), fit.sizes.tolist(), fit.rounded_inertia
        comparisons.append(
            FitComparison(
                seeds[index],
                *fit_summary,
                bool(index == best_index),
                agreement,
                recovery.tolist(),
            )
        )
    return comparisons

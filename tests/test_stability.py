import numpy as np
import pytest

from tests import brute_force
from tests.comparing import build_scaled_view
from tests.making import create_points_df
from wherewhen import cli
from wherewhen.clustering.agreement import adjusted_rand_index
from wherewhen.clustering.kmeans import PointCloud
from wherewhen.plans.stability import compare_fits
from wherewhen.queries import clusters


def max_jaccard_overlap(member_mask, labels):
    return max(
        (member_mask & (labels == label)).sum()
        / (member_mask | (labels == label)).sum()
        for label in set(labels)
    )


def test_stability_metrics_match_brute_force_on_sample_data(
    spark, medium_dir, tmp_path
):
    fits = clusters.cluster_stability(spark, medium_dir, str(tmp_path)).collect()
    points = build_scaled_view(medium_dir).points
    labels_by_fit = [
        brute_force.nearest_centre(points, np.array(fit.centres))[0] for fit in fits
    ]
    assert [fit.seed for fit in fits] == [42, 43, 44, 45, 46] and len(
        {str(fit.centres) for fit in fits}
    ) == 5
    for fit, labels in zip(fits, labels_by_fit):
        overlaps = [
            [
                max_jaccard_overlap(labels == label, other)
                for other in labels_by_fit
                if other is not labels
            ]
            for label in range(9)
        ]
        assert fit.sizes == np.bincount(labels).tolist() and min(fit.sizes) > 0
        assert fit.inertia == pytest.approx(
            np.square(points - np.array(fit.centres)[labels]).sum(), rel=1e-9
        )
        assert fit.agreement == pytest.approx(
            [brute_force.adjusted_rand_index(labels, other) for other in labels_by_fit]
        )
        assert fit.recovery == pytest.approx(np.mean(overlaps, axis=1))

    (best_fit,) = (fit for fit in fits if fit.is_best)
    assert best_fit == min(fits, key=lambda fit: fit.inertia)
    assert best_fit.inertia <= 1.1 * sum(
        row.sse for row in clusters.kmeans_from_centres(spark, medium_dir).collect()
    )
    profile_df = spark.read.csv(
        f"{tmp_path}/reports/clustering/stable_profile.csv",
        header=True,
        inferSchema=True,
    )
    assert sorted(profile_df.select("cluster", "n", "recovery").collect()) == [
        *zip(range(9), best_fit.sizes, best_fit.recovery)
    ]


def test_well_separated_clusters_are_stable_and_lowest_seed_breaks_ties(spark):
    points = (
        np.random.default_rng(1).normal(size=(600, 2))
        + 50 * (np.arange(600) % 3)[:, None]
    )
    with PointCloud.of(*create_points_df(spark, points)) as cloud:
        fits = compare_fits(cloud, 3, seeds=[9, 2, 5])
    assert [(fit.seed, fit.is_best) for fit in fits] == [
        (2, True),
        (5, False),
        (9, False),
    ]
    assert all(fit.agreement == fit.recovery == [1, 1, 1] for fit in fits)


def test_compare_fits_requires_enough_distinct_points_and_seeds(spark):
    with PointCloud.of(*create_points_df(spark, [1, 2] * 9)) as cloud:
        assert compare_fits(cloud, 3, seeds=[1, 2]) == []
        with pytest.raises(ValueError, match="two different seeds"):
            compare_fits(cloud, 2, seeds=[1, 1])


@pytest.mark.parametrize(
    ("shared", "index"),
    [([[7]], 1), ([[1, 1], [1, 1]], -0.5), ([[0, 10**12], [10**12, 0]], 1)],
)
def test_adjusted_rand_index_matches_known_values(shared, index):
    assert adjusted_rand_index(np.array(shared)) == index


def test_cli_accepts_k_and_seeds_and_overwrites_outputs(spark, small_dir, tmp_path):
    for seeds in (["1", "2", "3"], ["7", "8"]):
        cli.main(
            [
                "stability",
                f"{small_dir}/incidents.parquet",
                str(tmp_path),
                "-k",
                "4",
                "--seeds",
                *seeds,
            ]
        )
    fits = spark.read.parquet(f"{tmp_path}/clustering/stability").collect()
    assert [(fit.seed, len(fit.centres)) for fit in fits] == [(7, 4), (8, 4)]

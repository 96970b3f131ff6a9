import csv

import numpy as np
import pytest

from tests import brute_force
from tests.comparing import build_scaled_view
from tests.making import column, create_points_df, make_varying_density_points
from wherewhen.clustering.kmeans import PointCloud, assign, nearest
from wherewhen.clustering.profile import cluster_profile
from wherewhen.clustering.validity import (
    SilhouetteScore,
    best_k,
    silhouettes,
    validity_scores,
)
from wherewhen.operators.blocks import summed
from wherewhen.plans.clustering import run_k_sweep, write_profile
from wherewhen.queries import clusters
from wherewhen.runtime import create_local_dataframe


@pytest.fixture(scope="module")
def sample(medium_dir):
    return build_scaled_view(medium_dir)


def nearest_centroid_agreement(points, labels):
    centroids = [
        points[labels == label].mean(axis=0) for label in range(labels.max() + 1)
    ]
    return np.mean(brute_force.nearest_centre(points, centroids)[0] == labels)


@pytest.mark.parametrize(
    ("size", "total"), [(20, [[20, 0], [190 * 2**55 + 20, -20]]), (0, [[0, 0], [0, 0]])]
)
def test_integer_sums_are_exact_across_partitions(spark, size, total):
    def aggregate_batch(batch):
        return np.array(
            [[len(batch), 0], [(batch["id"].to_numpy() * 2**55 + 1).sum(), -len(batch)]]
        )

    assert (
        summed(
            spark.range(0, size, numPartitions=35),
            aggregate_batch,
            np.zeros((2, 2), int),
        ).tolist()
        == total
    )


def test_validity_and_silhouette_scores_match_known_values(spark):
    centre_sets = {
        2: [[0.5], [4.5]],
        3: [[0.0], [1.0], [4.5]],
        1: [[2.0], [99.0]],
        4: [[0.0], [1.0], [4.0], [5.0]],
    }
    centre_sets = {name: np.array(centres) for name, centres in centre_sets.items()}
    with PointCloud.of(*create_points_df(spark, [0, 1, 4, 5])) as cloud:
        validity = validity_scores(
            cloud,
            dict(
                zip(centre_sets, cloud.refine(list(centre_sets.values()), iterations=0))
            ),
        )
        scores = silhouettes(cloud, centre_sets)
    assert validity[2] == pytest.approx((2, 1, 0.25, 32))
    assert validity[1] == (1, 18, None, None) and validity[4] == (4, 0, None, None)
    assert scores[2] == pytest.approx((2, 0.746032), abs=1e-6)
    assert scores[3] == pytest.approx((3, (2 / 3 + 3 / 4) / 4))
    assert scores[1] == (1, None) and scores[4] == (4, 0)


def test_best_k_breaks_ties_by_lowest_k():
    assert (
        best_k(
            {
                4: SilhouetteScore(4, 0.3),
                3: SilhouetteScore(3, 0.3),
                2: SilhouetteScore(1, None),
            }
        )
        == 3
    )
    assert best_k({2: SilhouetteScore(1, None)}) is None


def test_ties_use_first_centre_and_empty_clusters_keep_their_centre(spark):
    df, feature_cols = create_points_df(spark, [0, 1, 2])
    centres = np.array([[2.0], [0.0], [0.0], [50.0]])
    assert column(
        assign(df, feature_cols, [centres], names=[7, 8, 9, 10]), "cluster"
    ).tolist() == [8, 7, 7]
    with PointCloud.of(df, feature_cols) as cloud:
        (result,) = cloud.refine([centres], iterations=20)
    assert result.centres.ravel().tolist() == [
        1.5,
        0,
        0,
        50,
    ] and result.sizes.tolist() == [2, 1, 0, 0]


def test_fit_handles_heavily_duplicated_point(spark):
    df = spark.range(200_000).selectExpr(
        "id AS row_id", "double(IF(id < 6, id + 1, 0)) AS x"
    )
    with PointCloud.of(df, ["x"]) as cloud:
        fitted = cloud.fit([4, 9], starts=2)
        assert run_k_sweep(cloud) == []
    assert len(fitted[0, 4].sizes) == 4 and fitted[0, 4].sizes.all()
    assert sorted(fitted[0, 9].centres.ravel()) == list(range(7))


def test_silhouette_matches_brute_force_on_varying_density_points(spark):
    points = make_varying_density_points(12_000, seed=1)
    centres = points[:7]
    with PointCloud.of(*create_points_df(spark, points)) as cloud:
        score = silhouettes(cloud, {7: centres})[7].score
    labels, _ = brute_force.nearest_centre(points, centres)
    assert score == pytest.approx(brute_force.silhouette(points, labels), abs=3e-3)


def test_kmeans_from_centres_matches_twenty_lloyd_iterations(spark, medium_dir, sample):
    _, points, trial_centres = sample
    centres = brute_force.lloyd(points, trial_centres[9], 20)
    labels, distances = brute_force.nearest_centre(points, centres)
    result = np.array(sorted(clusters.kmeans_from_centres(spark, medium_dir).collect()))
    expected = np.column_stack(
        [centres, np.bincount(labels), np.bincount(labels, distances**2)]
    )
    assert result[:, 1:] == pytest.approx(expected, abs=1e-6)


def test_kmeans_converges_with_low_inertia_and_is_deterministic(
    spark, medium_dir, sample
):
    _, points, trial_centres = sample
    first, second = (
        clusters.kmeans_clusters(spark, medium_dir).toArrow().sort_by("row_id")
        for _ in range(2)
    )
    labels = first["cluster"].to_numpy()
    distances = first["distance"].to_numpy()
    _, trial_distances = brute_force.nearest_centre(
        points, brute_force.lloyd(points, trial_centres[9], 20)
    )
    assert first == second
    assert (
        set(labels) == set(range(9))
        and nearest_centroid_agreement(points, labels) > 0.98
    )
    assert (distances**2).sum() < 1.02 * (trial_distances**2).sum()


def test_kmeans_by_class_clusters_each_top_class_separately(spark, medium_dir, sample):
    view, points, _ = sample
    result = (
        clusters.kmeans_by_class(spark, medium_dir).toPandas().sort_values("row_id")
    )
    assert set(result.category) == set(view.category.value_counts().index[:6])
    for category, members in result.groupby("category"):
        assert (
            members.row_id.tolist() == view.row_id[view.category == category].tolist()
        )
        assert members.cluster.nunique() == 9
        assert (
            nearest_centroid_agreement(
                points[view.category == category], members.cluster.to_numpy()
            )
            > 0.98
        )


def test_kmeans_sweep_scores_match_brute_force_on_fitted_centres(
    spark, medium_dir, sample
):
    _, points, trial_centres = sample
    rows = sorted(clusters.kmeans_sweep(spark, medium_dir).collect())
    assert [row.k for row in rows] == list(range(2, 11))
    assert [row for row in rows if row.is_chosen] == [
        max(rows, key=lambda row: row.silhouette)
    ]
    for row in rows:
        labels, distances = brute_force.nearest_centre(points, row.centres)
        assert row.inertia == pytest.approx((distances**2).sum())
        assert (
            row.inertia
            < (brute_force.nearest_centre(points, trial_centres[row.k])[1] ** 2).sum()
        )
        assert row.davies_bouldin == pytest.approx(
            brute_force.davies_bouldin(points, labels)
        )
        assert row.calinski_harabasz == pytest.approx(
            brute_force.calinski_harabasz(points, labels)
        )
        assert (
            np.linalg.norm(
                brute_force.lloyd(points, row.centres, 1) - row.centres, axis=1
            ).max()
            < 0.05
        )
        if row.is_chosen:
            assert row.silhouette == pytest.approx(
                brute_force.silhouette(points, labels), abs=2e-3
            )


def test_silhouette_by_k_matches_brute_force(spark, medium_dir, sample):
    _, points, trial_centres = sample
    rows_by_k = {
        row.k: row for row in clusters.silhouette_by_k(spark, medium_dir).collect()
    }
    for k in (2, 10):
        labels, _ = brute_force.nearest_centre(points, trial_centres[k])
        assert rows_by_k[k].n_clusters == len(set(labels))
        assert rows_by_k[k].silhouette == pytest.approx(
            brute_force.silhouette(points, labels), abs=2e-3
        )


def test_cluster_profile_csv_matches_known_values(spark, tmp_path):
    rows = [(5, 1.0, 2.0, 23, None), (5, 2.0, 4.0, 1, None)] + [
        (8, 0.0, 0.0, 12, name) for name in "dccbaa"
    ]
    members_df = create_local_dataframe(
        spark, rows, "cluster int, lat double, lon double, hour int, category string"
    )
    write_profile(cluster_profile(members_df), f"{tmp_path}/profile.csv")
    (part_file,) = tmp_path.glob("profile.csv/part-*")
    assert list(csv.reader(part_file.read_text().splitlines()))[1:] == [
        [
            "8",
            "6",
            "75.0",
            "0.0",
            "0.0",
            "12.0",
            "12.0",
            "Tarde (12h–18h)",
            "a (2); c (2); b (1)",
        ],
        ["5", "2", "25.0", "1.5", "3.0", "12.0", "12.0", "Madrugada (00h–06h)", ""],
    ]


def test_point_cloud_sum_reads_one_row_per_block(spark, monkeypatch):
    row_counts = []
    monkeypatch.setattr(
        "wherewhen.clustering.kmeans.summed",
        lambda df, *args: row_counts.append(df.count()) or summed(df, *args),
    )
    with PointCloud.of(
        spark.range(0, 9_000, 1, 3).selectExpr("id AS row_id", "double(id) AS x"), ["x"]
    ) as cloud:
        assert cloud.sum(lambda block: block.sum(axis=0), 2).tolist() == [
            sum(range(9_000)),
            0,
        ]
    assert row_counts == [3]


def test_nearest_breaks_ties_by_lowest_index_with_many_centres():
    labels, squared_distances = nearest(
        np.array([[0.5], [149.0], [130.0]]), np.arange(150.0).repeat(2)[:, None]
    )
    assert labels.tolist() == [0, 298, 260] and squared_distances.tolist() == [
        0.25,
        0,
        0,
    ]

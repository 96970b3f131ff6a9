"""Test hierarchy construction and cluster selection on basin graphs against brute-force single linkage."""

import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.comparing import get_executed_plan
from wherewhen.clustering import selection
from wherewhen.clustering.chains import paths_to_root
from wherewhen.operators.ordering import with_earlier
from wherewhen.runtime import Counted, create_local_dataframe, pin

LINK_SCHEMA = "a bigint, b bigint, level double"
MEMBER_SCHEMA = "point bigint, peak bigint, level double, weight bigint"


def make_random_basins(seed, n_basins, n_levels, min_size):
    """Generate members and links with many tied levels. Some peaks have enough weight to form a cluster alone."""
    rng = np.random.default_rng(seed)
    sorted_levels = np.sort(rng.uniform(1, 4, n_levels))
    min_level_indices = rng.integers(n_levels // 2, size=n_basins)

    def sample_level_above(*peaks):
        return float(
            sorted_levels[rng.integers(min_level_indices[list(peaks)].max(), n_levels)]
        )

    members = [
        (peak, peak, float(sorted_levels[index]), int(rng.integers(1, 4)))
        for peak, index in enumerate(min_level_indices)
    ]
    members[::40] = [(peak, peak, 0.0, min_size) for peak in range(0, n_basins, 40)]
    assigned_peaks = rng.integers(n_basins, size=4 * n_basins).tolist()
    members += [
        (point, peak, sample_level_above(peak), 1)
        for point, peak in enumerate(assigned_peaks, n_basins)
    ]
    pairs = [
        (peak, max(0, peak - int(rng.integers(1, 4))))
        for peak in [*range(1, n_basins), *range(1, n_basins, 3)]
    ]
    return members, [(a, b, sample_level_above(a, b)) for a, b in pairs]


def brute_force_labels(members, links, min_size):
    edges = [(level, a, b) for a, b, level, *_ in [*members, *links] if a != b]
    duplicates = [
        (level, point) for point, _, level, weight in members for _ in range(weight - 1)
    ]
    edges += [
        (*duplicate, node_id)
        for node_id, duplicate in enumerate(duplicates, len(members))
    ]
    component = np.arange(len(members) + len(duplicates))
    mst_edges = []
    for level, a, b in sorted(edges):
        if component[a] != component[b]:
            component[component == component[a]] = component[b]
            mst_edges.append((level, a, b))
    return brute_force.select_clusters(len(component), mst_edges, min_size)[
        : len(members)
    ]


def collect_cluster_labels(spark, members, links, min_sizes, **options):
    dfs = create_local_dataframe(spark, members, MEMBER_SCHEMA), create_local_dataframe(
        spark, links, LINK_SCHEMA
    )
    return [
        row.cluster
        for row in sorted(
            selection.select_clusters(*dfs, min_sizes, **options).collect()
        )
    ]


def assert_same_clusters(actual, expected):
    assert [cluster is None for cluster in actual] == (expected < 0).tolist()
    assert len(set(zip(actual, expected))) == len(set(actual)) == len(set(expected)) > 2


def assert_matches_brute_force(spark, members, links, min_size, **options):
    actual = collect_cluster_labels(spark, members, links, [min_size], **options)
    assert_same_clusters(actual, brute_force_labels(members, links, min_size))


@pytest.mark.parametrize(
    ("levels", "min_size"), [(6, 5), (25, 12), (5_000, 4), (5_000, 30)]
)
def test_clusters_match_brute_force(spark, levels, min_size):
    assert_matches_brute_force(
        spark, *make_random_basins(levels, 500, levels, min_size), min_size
    )


def test_clusters_match_brute_force_with_small_tasks_and_no_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr("wherewhen.runtime.BROADCAST_BYTES", 0)
    assert_matches_brute_force(
        spark, *make_random_basins(1, 30, 20, 5), 5, task_rows=15
    )


def test_batched_graphs_of_different_depths_are_clustered_independently(spark):
    min_sizes, members, links = [4, 30, 5], [], []
    graphs = [
        make_random_basins(5_000, 500, 5_000, 4),
        make_random_basins(7, 500, 5_000, 30),
        make_random_basins(1, 30, 20, 5),
    ]
    for graph_id, tables in enumerate(graphs):
        for combined_rows, graph_rows in zip((members, links), tables):
            combined_rows += [
                (3 * (a - 9) + graph_id, 3 * (b - 9) + graph_id, *rest)
                for a, b, *rest in graph_rows
            ]
    labelled_members = list(
        zip(
            sorted(members),
            collect_cluster_labels(spark, members, links, min_sizes),
            strict=True,
        )
    )
    for graph_id, (tables, min_size) in enumerate(zip(graphs, min_sizes)):
        graph_rows = [
            cluster
            for (point, *_), cluster in labelled_members
            if point % 3 == graph_id
        ]
        assert_same_clusters(graph_rows, brute_force_labels(*tables, min_size))


def test_peaks_share_chain_iff_connected_at_or_below_threshold(spark):
    _, links = make_random_basins(2, 40, 12, 5)
    paths = dict(
        paths_to_root(create_local_dataframe(spark, links, LINK_SCHEMA)).rows.collect()
    )
    component = np.arange(40)
    assert max(map(len, paths.values())) <= np.log2(40) + 1
    for threshold in sorted({level for *_, level in links}):
        for a, b, _ in (link for link in links if link[2] == threshold):
            component[component == component[a]] = component[b]
        chains = [
            next(chain for chain in paths[peak] if threshold < chain.end)
            for peak in range(40)
        ]
        assert all(
            (chains[a] == chains[b]) == (component[a] == component[b])
            for a, b in combinations(range(40), 2)
        )


def test_large_component_with_tied_levels_is_single_merge_event(spark, monkeypatch):
    def spy_with_earlier(rows, keys, *args):
        max_group_sizes.append(
            rows.rows.groupBy(keys).count().agg(F.max("count")).first()[0]
        )
        return with_earlier(rows, keys, *args)

    max_group_sizes = []
    peaks_df = spark.range(30_000)
    monkeypatch.setattr(selection, "with_earlier", spy_with_earlier)
    members_df = pin(
        peaks_df.selectExpr("id AS point", "id AS peak", "0D AS level", "5L AS weight")
    )
    labelled_df = selection.select_clusters(
        members_df, peaks_df.selectExpr("id AS a", "id div 2 AS b", "1D AS level"), [5]
    )
    assert (
        labelled_df.agg(F.count_distinct("cluster")).first()[0] == 30_000
        and max(max_group_sizes) <= 2
    )


def test_running_totals_for_skewed_key_are_split_across_tasks(spark):
    df = spark.range(9_000).selectExpr(
        "IF(id < 8000, 0, id) AS key", "id", "id AS latest"
    )
    totals_df = with_earlier(
        Counted(df, 9_000),
        ["key"],
        ["id"],
        {"id": F.sum, "latest": F.max},
        task_rows=500,
    )
    actual = sorted(totals_df.select("id", "id_before", "latest_before").collect())
    expected = [
        (n, n * (n - 1) // 2, n - 1) if 0 < n < 8_000 else (n, None, None)
        for n in range(9_000)
    ]
    assert actual == expected
    assert "windowspecdefinition(key, _range" in re.sub(
        r"#\d+L?", "", get_executed_plan(totals_df)
    )

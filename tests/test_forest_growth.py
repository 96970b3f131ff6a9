"""Test that forest training cost scales with cell count and that its optimisations do not change the splits."""

import tracemalloc

import numpy as np
import pytest

from tests.comparing import record_fetch_sizes
from wherewhen.models.classifier import TrainingSet
from wherewhen.models.forest import RandomForest, _Branch, _ForestBuilder
from wherewhen.models.trees import Binning
from wherewhen.operators.classes import class_sizes


@pytest.fixture(scope="module")
def training(spark):
    """Synthetic training set with 100 locations and up to 10 classes per location."""
    columns = (
        "id AS row_id",
        "double(id % 100) AS lat",
        "string(pmod(hash(id), 1 + id % 100 div 10)) AS category",
    )
    df = spark.range(0, 30_000, numPartitions=2).selectExpr(
        *columns, "double(id % 100) AS lon"
    )
    return TrainingSet.of(df, class_sizes(df), ["lat", "lon"])


def reference_thresholds(counts, min_leaf_rows, path=1, bin_offset=0):
    """Return the split threshold for each node path of a Gini tree built from row counts by bin and class."""
    child_counts = {
        cut: (counts[:cut].sum(axis=0), counts[cut:].sum(axis=0))
        for cut in range(1, len(counts))
    }
    valid_cuts = [
        cut
        for cut, pair in child_counts.items()
        if min(map(sum, pair)) >= min_leaf_rows
    ]
    if not valid_cuts:
        return {}
    cut = max(
        valid_cuts,
        key=lambda cut: sum(child @ child / child.sum() for child in child_counts[cut]),
    )
    left = reference_thresholds(counts[:cut], min_leaf_rows, 2 * path, bin_offset)
    return (
        {path: bin_offset + cut - 1}
        | left
        | reference_thresholds(
            counts[cut:], min_leaf_rows, 2 * path + 1, bin_offset + cut
        )
    )


@pytest.mark.parametrize("entries", [50, 1_000_000])
def test_branch_matches_reference_splits_while_recounting_few_cells(
    monkeypatch, entries
):
    rng = np.random.default_rng(0)
    original_count = _ForestBuilder.count
    rows_counted = []
    counts = rng.integers(300, size=(120, 5)) * (rng.random((120, 1)) < 0.8)
    cells = np.column_stack([*np.nonzero(counts), counts[counts > 0]]).astype(np.uint16)
    monkeypatch.setattr("wherewhen.models.forest.ENTRIES_PER_PASS", entries)
    monkeypatch.setattr(
        _ForestBuilder,
        "count",
        lambda *args: rows_counted.append(args[1][-1].sum()) or original_count(*args),
    )
    branch = _Branch(0)
    _ForestBuilder(
        RandomForest(max_depth=60, min_leaf_rows=900),
        Binning([(0, 1)], [range(119)]),
        5,
    ).grow(branch, cells)
    splits = branch.splits().to_pydict()
    assert dict(zip(splits["path"], splits["threshold"])) == reference_thresholds(
        counts, 900
    )
    assert sum(rows_counted) < sum(map(sum, splits["counts"])) / 2


def test_partition_count_scales_with_cells_not_rows(training, monkeypatch):
    original_grow = _ForestBuilder.grow_branches
    partition_counts = []

    def spy_grow_branches(builder, cells_df, *args):
        partition_counts.append(cells_df.rdd.getNumPartitions())
        return original_grow(builder, cells_df, *args)

    monkeypatch.setattr("wherewhen.models.forest.MOST_TASK_CELLS", 1_000)
    monkeypatch.setattr(_ForestBuilder, "grow_branches", spy_grow_branches)
    training.fit(RandomForest(trees=2))
    assert partition_counts == [1]


def test_large_nodes_are_split_without_collecting_histograms(
    spark, training, monkeypatch
):
    reference = training.fit(RandomForest(trees=3)).model
    fetch_sizes = record_fetch_sizes(spark, monkeypatch)
    distributed = training.fit(RandomForest(trees=3, task_cells=400)).model
    bins = np.arange(100).repeat(2).reshape(-1, 2)
    assert (distributed.predict(bins) == reference.predict(bins)).all()
    assert len(fetch_sizes) > 2 and max(fetch_sizes) == 3


def test_branch_growth_memory_per_cell_is_bounded():
    bin_counts = (128, 128, 13, 13)
    cells = (
        np.random.default_rng(1)
        .integers([0, 0, 0, 0, 0, 1], [*bin_counts, 20, 9], (300_000, 6))
        .astype(np.uint8)
    )
    builder = _ForestBuilder(
        RandomForest(max_depth=5),
        Binning([(0, 1)] * 4, [range(n_bins - 1) for n_bins in bin_counts]),
        20,
    )
    tracemalloc.start()
    builder.grow(branch := _Branch(0), cells)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(branch.paths) > 30 and peak_bytes < 70 * len(cells)

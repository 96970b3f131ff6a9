"""Test that a scoring task caches predictions only for repeated cells and keeps the cache index small."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pytest

from wherewhen.models.trees import Binning, Tree, TreeEnsemble


@pytest.fixture
def model():
    tree = replace(
        Tree.complete([(0, [199]), (1, [99, 299])]),
        value=np.random.default_rng(0).random((7, 3)),
    )
    return TreeEnsemble(Binning([(0, 1)] * 2, [range(399)] * 2), [tree], boosted=False)


@pytest.fixture
def cells():
    """Return each of the model's cells (combinations of feature bins) once, in random order."""
    return np.random.default_rng(1).permutation(np.argwhere(np.ones((400, 400))))


def measure_memory_growth(model, batches):
    """Return the increase in allocated bytes between the first and last scored batch."""
    tracemalloc.start()
    allocated_bytes = [
        tracemalloc.get_traced_memory()[0] for _ in model.predict_batches(batches)
    ]
    tracemalloc.stop()
    return allocated_bytes[-1] - allocated_bytes[0]


def test_unique_cells_are_not_cached(model, cells):
    assert measure_memory_growth(model, np.split(cells, 40)) < len(cells)


def test_cache_index_uses_few_bytes_per_repeated_cell(model, cells):
    assert measure_memory_growth(
        model, np.split(cells.repeat(2, axis=0), 40)
    ) < 20 * len(cells)


@pytest.mark.parametrize(
    ("room", "predictions"), [(0, 15_000), (1_200, 12_600), (5_000, 5_000)]
)
def test_repeated_cells_are_predicted_once_up_to_cache_capacity(
    model, cells, monkeypatch, room, predictions
):
    batches = [cells[:0], *np.split(cells[:5_000].repeat(2, axis=0), 10)] * 3
    expected = model.predict(np.vstack(batches))
    original_predict = TreeEnsemble.predict
    prediction_counts = []
    monkeypatch.setattr("wherewhen.models.trees.REMEMBERED_ENTRIES", 3 * room)
    monkeypatch.setattr(
        TreeEnsemble,
        "predict",
        lambda self, bins: prediction_counts.append(len(bins))
        or original_predict(self, bins),
    )
    assert (np.vstack(list(model.predict_batches(batches))) == expected).all()
    assert sum(prediction_counts) == predictions

"""Shared code for the random forest and boosted trees: feature binning, histogram-based split search, and scoring.

Once location and hour are binned, any number of incidents aggregates into a bounded table of cells
with counts. Both models scan the incidents once to build that table, and run all later passes on it.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wherewhen.functions.basics import collection_literal, sql_double
from wherewhen.operators.blocks import (
    as_lists,
    from_bytes,
    lists_to_matrix,
    downcast_counts,
    to_bytes,
)
from wherewhen.runtime import column_names

# Bin edges lie on a uniform grid with this many steps between a feature's minimum and maximum training values.
QUANTIZATION_STEPS = 4_096

NO_THRESHOLD = np.iinfo(np.int32).max
MIN_GAIN = 1e-9

# Maximum number of probabilities in a task's prediction cache.
REMEMBERED_ENTRIES = 12_000_000

# Schemas for serializing a tree as a single row.
NODE_SCHEMA = "feature array<bigint>, threshold array<bigint>, left array<bigint>, value array<double>"
COUNTING_SCHEMA = """feature binary, threshold binary, left binary, value binary, labels binary, sizes binary,
    width bigint"""


class Binning(NamedTuple):
    """Each standardized feature's quantization range, and the inclusive upper edge of every bin but the last.

    Histograms concatenate the bins of all features. A slot is an index into that concatenation.
    """

    spans: Sequence[Sequence[float]]
    edges: Sequence[Sequence[int]]

    def columns(self, features: Sequence[str]) -> list[Column]:
        """Return a bin index column for each feature, named `bin_0`, `bin_1` and so on."""
        steps = np.arange(QUANTIZATION_STEPS + 1)
        lookups = [
            collection_literal(np.searchsorted(edges, steps).tolist(), "array<int>")
            for edges in self.edges
        ]
        return [
            F.get(lookup, F.expr(_quantize_feature(feature, span))).alias(f"bin_{i}")
            for i, (lookup, feature, span) in enumerate(
                zip(lookups, features, self.spans, strict=True)
            )
        ]

    @property
    def sizes(self) -> np.ndarray:
        """Number of bins per feature."""
        return np.array([len(edges) + 1 for edges in self.edges])

    @property
    def first_slots(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes

    @property
    def slots(self) -> int:
        return int(self.sizes.sum())


class Lattice(NamedTuple):
    """Each standardized feature's (min, max) range, and the row counts of its non-empty quantization steps."""

    spans: Sequence[Sequence[float]]
    counts: Sequence[np.ndarray]

    @classmethod
    def of(
        cls, rows: DataFrame, features: Sequence[str], spans: Sequence[Sequence[float]]
    ) -> "Lattice":
        """Count the rows per feature and quantization step in a single pass."""
        explode_expr = f"posexplode(array({', '.join(map(_quantize_feature, features, spans))})) AS (feature, step)"
        counts = np.array(
            sorted(
                rows.selectExpr(explode_expr)
                .groupBy("feature", "step")
                .count()
                .collect()
            )
        )
        return cls(
            spans,
            [counts[counts[:, 0] == feature, 1:].T for feature in range(len(features))],
        )

    def binning(self, max_bins: int) -> Binning:
        """Compute up to `max_bins` approximately equal-frequency bins per feature."""
        return Binning(
            self.spans,
            [
                _equal_frequency_edges(steps, counts, max_bins)
                for steps, counts in self.counts
            ],
        )


class Splits(NamedTuple):
    """The best split of each node for which one was `found`, with the histogram totals on each side."""

    found: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray
    sides: np.ndarray


def best_splits(
    histogram: np.ndarray, binning: Binning, min_child_sizes: tuple[float, float]
) -> Splits:
    """Find the split with the largest variance reduction for each node.

    `histogram[node, slot]` holds a sum per target, then a weight, then a count. `min_child_sizes` is the
    minimum (weight, count) required on each side.
    """
    slot_to_feature = np.repeat(np.arange(len(binning.edges)), binning.sizes)
    left = np.empty_like(histogram)
    for offset, size in zip(binning.first_slots, binning.sizes):
        np.cumsum(
            histogram[:, offset : offset + size],
            axis=1,
            out=left[:, offset : offset + size],
        )
    total = left[:, -1]
    gain = _split_gains(left, total, min_child_sizes)
    found = gain.max(axis=1) > MIN_GAIN
    slot = gain.argmax(axis=1)[found]
    sides = np.stack(
        [left[found, slot], total[found] - left[found, slot]], axis=1
    ).reshape(-1, histogram.shape[-1])
    return Splits(
        found,
        slot_to_feature[slot],
        slot - binning.first_slots[slot_to_feature[slot]],
        gain[found, slot],
        sides,
    )


@dataclass
class Tree:
    """An array-based decision tree, root first. The right child is at `left + 1`, and a leaf points to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    @classmethod
    def leaf(cls, value: np.ndarray) -> "Tree":
        """Create a single-node tree."""
        return cls(
            np.zeros(1, int),
            np.full(1, NO_THRESHOLD),
            np.zeros(1, int),
            np.array([value], float),
        )

    @classmethod
    def complete(cls, levels: Sequence[tuple[int, Sequence[int]]]) -> "Tree":
        """Create a complete tree without values from one feature per level and its thresholds, left to right."""
        splits = np.array(
            [
                (feature, threshold)
                for feature, thresholds in levels
                for threshold in thresholds
            ]
        )
        feature, threshold = np.vstack(
            [splits, [(0, NO_THRESHOLD)] * (len(splits) + 1)]
        ).T
        nodes = np.arange(len(feature))
        return cls(
            feature,
            threshold,
            np.where(nodes < len(splits), 2 * nodes + 1, nodes),
            np.empty((len(nodes), 0)),
        )

    @classmethod
    def from_rows(cls, rows: pa.Table) -> Iterator["Tree"]:
        """Deserialize trees from a table with the `NODE_SCHEMA` columns."""
        for row in zip(*rows.select(column_names(NODE_SCHEMA)).columns):
            feature, threshold, left, value = (field.values.to_numpy() for field in row)
            yield cls(feature, threshold, left, value.reshape(len(left), -1))

    @staticmethod
    def as_columns(trees: Sequence["Tree"]) -> dict[str, list[np.ndarray]]:
        """Serialize trees to the `NODE_SCHEMA` columns."""
        return {
            name: [getattr(tree, name).ravel() for tree in trees]
            for name in column_names(NODE_SCHEMA)
        }

    @property
    def leaf_nodes(self) -> np.ndarray:
        return np.flatnonzero(self.threshold == NO_THRESHOLD)

    @property
    def classes(self) -> int:
        return self.value.shape[1]

    def grafted(self, subtrees: Mapping[int, "Tree"]) -> "Tree":
        """Return a copy with the n-th leaf replaced by `subtrees[n]`. All other leaves hold zeros."""
        zeros = np.zeros(
            (
                len(self.left),
                max(subtree.value.shape[1] for subtree in subtrees.values()),
            )
        )
        offsets = np.cumsum(
            [len(self.left), *(len(subtree.left) for subtree in subtrees.values())]
        )[:-1]
        shifted = [
            replace(subtree, left=subtree.left + offset)
            for subtree, offset in zip(subtrees.values(), offsets)
        ]
        tree_arrays = [
            vars(tree).values() for tree in (replace(self, value=zeros), *shifted)
        ]
        merged = Tree(*map(np.concatenate, zip(*tree_arrays)))
        for array in vars(merged).values():
            array[self.leaf_nodes[list(subtrees)]] = array[offsets]
        return merged

    def split(
        self, nodes: np.ndarray, splits: Splits, values: np.ndarray
    ) -> np.ndarray:
        """Add two leaves with the given `values` to each of the `nodes` that has a split, and return the new leaves."""
        children = len(self.left) + np.arange(len(values))
        parents = nodes[splits.found]
        self.feature[parents], self.threshold[parents] = (
            splits.feature,
            splits.threshold,
        )
        self.left[parents] = children[::2]
        self._append(
            Tree(
                np.zeros_like(children),
                np.full_like(children, NO_THRESHOLD),
                children,
                values,
            )
        )
        return children

    def step(self, bins: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Advance each row of `bins` one level down from its current node."""
        feature_bins = bins.take(
            np.arange(0, bins.size, bins.shape[1]) + self.feature.take(nodes)
        )
        return self.left.take(nodes) + (feature_bins > self.threshold.take(nodes))

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row of `bins`."""
        nodes = np.zeros(len(bins), int)
        while not np.array_equal(next_nodes := self.step(bins, nodes), nodes):
            nodes = next_nodes
        return nodes

    def add_leaves(self, bins: np.ndarray, total: np.ndarray) -> None:
        """Add each row's leaf values to the matching row of `total`, in place."""
        total += self.value.take(self.leaves(bins), axis=0)

    def _append(self, nodes: "Tree") -> None:
        for name, array in vars(nodes).items():
            setattr(self, name, np.concatenate([getattr(self, name), array]))


@dataclass
class CountingTree(Tree):
    """A tree whose leaves predict class frequencies, stored sparsely as most leaves have few of the `width` classes.

    `value` and `labels` hold the nonzero class counts and their labels, concatenated in leaf order. `sizes` holds
    the number of entries per node.
    """

    labels: np.ndarray
    sizes: np.ndarray
    width: int

    @classmethod
    def leaf(cls, value: np.ndarray) -> "CountingTree":
        """Create a single-node tree from per-class row counts."""
        node = Tree.leaf(value)
        labels = np.flatnonzero(value)
        return cls(
            node.feature,
            node.threshold,
            node.left,
            value[labels],
            labels,
            np.array([len(labels)]),
            len(value),
        )

    @classmethod
    def from_rows(cls, rows: pa.Table) -> Iterator["CountingTree"]:
        """Deserialize trees from a table with the `COUNTING_SCHEMA` columns."""
        for *arrays, width in zip(*rows.select(column_names(COUNTING_SCHEMA)).columns):
            yield cls(*(from_bytes(field.as_py()) for field in arrays), width.as_py())

    @staticmethod
    def as_columns(trees: Sequence["CountingTree"]) -> dict[str, list]:
        """Serialize trees to the `COUNTING_SCHEMA` columns, downcasting each array to the smallest dtype that fits."""
        array_cols = column_names(COUNTING_SCHEMA)[:-1]
        columns = {
            name: [to_bytes(downcast_counts(getattr(tree, name))) for tree in trees]
            for name in array_cols
        }
        return columns | {"width": [tree.width for tree in trees]}

    @property
    def classes(self) -> int:
        return self.width

    def add_leaves(self, bins: np.ndarray, total: np.ndarray) -> None:
        """Add the class frequencies of each row's leaf to the matching row of `total`, in place."""
        leaves = self.leaves(bins)
        node_sizes = self.sizes.astype(int)
        sizes = node_sizes.take(leaves)
        ends = np.cumsum(sizes)
        entry_idx = np.arange(sizes.sum()) + np.repeat(
            np.cumsum(node_sizes).take(leaves) - ends, sizes
        )
        counts = self.value.take(entry_idx).astype(float)
        flat_idx = np.arange(0, total.size, self.width).repeat(
            sizes
        ) + self.labels.take(entry_idx)
        np.add.at(
            total.reshape(-1),
            flat_idx,
            counts / np.add.reduceat(counts, ends - sizes).repeat(sizes),
        )


class TreeEnsemble(NamedTuple):
    """Trees whose leaves hold one value per class: probabilities to average or, if `boosted`, logits to sum."""

    binning: Binning
    trees: Sequence[Tree]
    boosted: bool

    def predict(self, bins: np.ndarray) -> np.ndarray:
        """Return the class probabilities for binned rows."""
        total = sum_leaf_values(self.trees, bins)
        return (
            softmax(total) if self.boosted else total / total.sum(axis=1, keepdims=True)
        )

    def predict_batches(self, batches: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        """Run `predict` on each batch, caching the first cells seen, which usually include the most frequent ones.

        Batches without duplicates are not cached, so input already grouped by cell needs memory for only one batch.
        """
        num_classes = self.trees[0].classes
        cache = np.empty((REMEMBERED_ENTRIES // num_classes, num_classes))
        # Cache keys are sorted, and end with a sentinel that matches no cell.
        cache_keys = np.array([np.iinfo(int).max])
        cache_rows = np.array([-1])
        for bins in batches:
            keys = np.ravel_multi_index(bins.T, self.binning.sizes)
            unique_keys, first_rows, inverse = np.unique(
                keys, return_index=True, return_inverse=True
            )
            positions = cache_keys.searchsorted(unique_keys)
            cache_idx = np.where(
                cache_keys[positions] == unique_keys, cache_rows[positions], -1
            )
            probs = np.empty((len(unique_keys), num_classes))
            misses = np.flatnonzero(cache_idx < 0)
            probs[cache_idx >= 0], probs[misses] = cache[
                cache_idx[cache_idx >= 0]
            ], self.predict(bins[first_rows[misses]])
            num_cached = len(cache_keys) - 1
            to_cache = misses[: len(cache) - num_cached]
            if len(to_cache) and len(unique_keys) < len(bins):
                cache[num_cached : num_cached + len(to_cache)] = probs[to_cache]
                cache_keys = np.insert(
                    cache_keys, positions[to_cache], unique_keys[to_cache]
                )
                cache_rows = np.insert(
                    cache_rows,
                    positions[to_cache],
                    np.arange(num_cached, num_cached + len(to_cache)),
                )
            yield probs[inverse]

    def scoring(self, features: Sequence[str]) -> list[dict[str, Column]]:
        @F.arrow_udf("array<double>")
        def tree_probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(
                as_lists,
                self.predict_batches(
                    lists_to_matrix(batch, len(features)) for batch in batches
                ),
            )

        return [
            {"probability": tree_probability(F.array(*self.binning.columns(features)))}
        ]

    def cell(self, features: Sequence[str]) -> list[Column]:
        return self.binning.columns(features)


def sum_leaf_values(trees: Sequence[Tree], bins: np.ndarray) -> np.ndarray:
    """Sum each row's leaf values across all trees."""
    total = np.zeros((len(bins), trees[0].classes))
    for tree in trees:
        tree.add_leaves(bins, total)
    return total


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exps = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exps / exps.sum(axis=1, keepdims=True)


def _quantize_feature(feature: str, span: Sequence[float]) -> str:
    (low, high), scale = map(sql_double, span), sql_double(
        QUANTIZATION_STEPS / (span[1] - span[0])
    )
    return f"int(rint((least(greatest({feature}, {low}), {high}) - {low}) * {scale}))"


def _equal_frequency_edges(
    steps: np.ndarray, counts: np.ndarray, max_bins: int
) -> list[int]:
    """Compute quantile bin edges. Each step's count is capped at one bin's size, so skew doesn't waste bins."""
    if len(steps) <= max_bins:
        return steps[:-1].tolist()
    top_counts = np.sort(counts)[::-1][:max_bins]
    bin_size = (
        (counts.sum() - np.cumsum(top_counts) + top_counts) / np.arange(max_bins, 0, -1)
    ).min()
    quantiles = np.searchsorted(
        np.cumsum(np.minimum(counts, bin_size)), np.arange(1, max_bins) * bin_size
    )
    return np.unique(steps[np.minimum(quantiles, len(steps) - 2)]).tolist()


def _split_gains(
    left: np.ndarray, total: np.ndarray, min_child_sizes: tuple[float, float]
) -> np.ndarray:
    """Return the gain in (squared target sums / weight) per node and slot, or 0 where a child would be too small."""
    left_sums = left[..., :-2]
    total_sums = total[:, :-2]
    left_sizes = left[..., -2:]
    right_sizes = total[:, None, -2:] - left[..., -2:]
    total_sq = np.square(total_sums).sum(axis=1, keepdims=True)
    left_sq = np.einsum("nsk,nsk->ns", left_sums, left_sums)
    right_sq = total_sq - 2 * np.einsum("nsk,nk->ns", left_sums, total_sums) + left_sq
    is_valid = (np.minimum(left_sizes, right_sizes) >= min_child_sizes).all(axis=-1)
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = (
            left_sq / left_sizes[..., 0]
            + right_sq / right_sizes[..., 0]
            - total_sq / total[:, -2:-1]
        )
    return np.where(is_valid, gain, 0)

"""A random forest trained on aggregated cells (distinct binned rows with their counts) instead of raw rows.

Nodes with too many cells for one task are split using histograms aggregated by Spark. Each node that
is small enough is shuffled to a single task, which builds the rest of its subtree (Panda et al.,
PLANET, 2009). MLlib's forest passes every row through every tree at every level, and was more than
ten times slower on four features.

Tasks use sparse histograms and compute only the smaller child's. The sibling's comes from histogram subtraction.

Every random draw is a hash of the seed, the tree ID, and a cell or a node's path. The forest is
therefore deterministic, regardless of where nodes are split or how the cells are partitioned.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wherewhen.clustering.kdtree import iter_group_indices
from wherewhen.models.classifier import TrainingSet
from wherewhen.models.trees import (
    COUNTING_SCHEMA,
    MIN_GAIN,
    NO_THRESHOLD,
    Binning,
    CountingTree,
    Splits,
    Tree,
    TreeEnsemble,
)
from wherewhen.operators.blocks import (
    as_matrix,
    from_bytes,
    downcast_counts,
    splitmix64,
    to_bytes,
)
from wherewhen.runtime import (
    cached,
    column_names,
    checkpoint_and_count,
    compute_task_count,
)
from wherewhen.settings import SEED

FEWEST_TASK_CELLS = 10_000
MOST_TASK_CELLS = 100_000

# Maximum number of subtrees that one task builds sequentially.
MAX_BRANCHES_PER_TASK = 8

# Maximum number of histogram entries processed at once.
ENTRIES_PER_PASS = 1_000_000

# Cells of finished nodes are retained up to this fraction, because filtering them out copies all remaining cells.
IDLE_SHARE = 0.25

# Paths use heap numbering: the root is 1, and the children of `path` are `2 * path` and `2 * path + 1`.
SPLIT_SCHEMA = """tree bigint, path bigint, priority double, feature bigint, threshold bigint,
    labels array<bigint>, counts array<bigint>"""
MAX_TREE_DEPTH = 62

BEST_SPLIT_SCHEMA = "place bigint, feature bigint, threshold bigint, gain double, sides array<double>, cells array<double>"


class RandomForest(NamedTuple):
    """Random forest estimator. Trees over `max_leaves` keep their best splits. `task_cells` doesn't affect results."""

    trees: int = 100
    max_depth: int = 16
    max_leaves: int = 2_500
    min_leaf_rows: int = 200
    bootstrap_share: float = 0.5
    bins: int = 128
    seed: int = SEED
    task_cells: int = 500_000

    def fit(self, training: TrainingSet) -> TreeEnsemble:
        """Aggregate the training rows into cells (feature bins, label, incident count) and fit the trees on them."""
        if not 1 <= self.max_depth <= MAX_TREE_DEPTH:
            raise ValueError(f"The depth must be from 1 to {MAX_TREE_DEPTH}")
        binning = training.lattice().binning(self.bins)
        class_counts = training.label_sizes
        builder = _ForestBuilder(self, binning, len(class_counts))
        binned_df = training.rows.select(*binning.columns(training.features), "label")
        cells = checkpoint_and_count(binned_df.groupBy(binned_df.columns).count())
        num_tasks = compute_task_count(
            binned_df.sparkSession, cells.size, FEWEST_TASK_CELLS, MOST_TASK_CELLS
        )
        top_trees = [_Branch(tree_id) for tree_id in range(self.trees)]
        with cached(cells.rows.repartition(num_tasks, *binned_df.columns)) as cells_df:
            splits_df = builder.grow_branches(
                cells_df,
                top_trees,
                builder.split_large_nodes(cells_df, top_trees, cells.size),
            )
            # A split's priority is the minimum gain along its path, so it never outranks its parent.
            rank_expr = "row_number() OVER (PARTITION BY tree ORDER BY priority DESC, path) AS place"
            trees = builder.assemble(
                splits_df.selectExpr("*", rank_expr).filter(
                    f"place < {self.max_leaves}"
                )
            )
        leaf_tree = CountingTree.leaf(np.array(class_counts))
        return TreeEnsemble(
            binning,
            [trees.get(tree_id, leaf_tree) for tree_id in range(self.trees)],
            boosted=False,
        )


class _Branch:
    """A subtree of tree `number`, with each node's path and priority (the minimum split gain along that path)."""

    def __init__(self, tree_id: int, path: int = 1, priority: float = np.inf):
        self.number = tree_id
        self.tree = Tree.leaf(np.empty(0))
        self.paths = np.array([path])
        self.priorities = np.array([priority])
        self._tallies = [np.empty((3, 0), int)]

    def split(self, nodes: np.ndarray, splits: Splits) -> np.ndarray:
        """Split the `nodes` for which a split was found, and return their children."""
        parents = nodes[splits.found]
        self.paths = np.append(self.paths, 2 * self.paths[parents, None] + [0, 1])
        self.priorities = np.append(
            self.priorities, np.minimum(self.priorities[parents], splits.gain).repeat(2)
        )
        counts = np.hstack([splits.sides[::2], splits.sides[1::2]]).astype(int)
        self._tallies.append(
            (
                np.count_nonzero(counts, axis=1),
                np.nonzero(counts)[1],
                counts[counts > 0],
            )
        )
        return self.tree.split(nodes, splits, np.empty((len(splits.sides), 0)))

    def least_priority(self, k: int) -> float:
        """Return the k-th highest split priority so far. Nodes with a lower priority cannot yield a top-k split."""
        priorities = self.priorities[1::2]
        return np.partition(priorities, -k)[-k] if len(priorities) >= k > 0 else -np.inf

    def splits(self) -> pa.Table:
        """Return the splits as `SPLIT_SCHEMA` rows, with the children's nonzero class counts in `labels` and `counts`.

        The right child's `labels` are offset by the number of classes.
        """
        internal = np.flatnonzero(self.tree.threshold != NO_THRESHOLD)
        internal = internal[self.tree.left[internal].argsort()]
        lengths, *entries = map(np.concatenate, zip(*self._tallies))
        count_cols = [
            pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)), values)
            for values in entries
        ]
        node_cols = (
            np.full(len(internal), self.number),
            self.paths[internal],
            self.priorities[1::2],
        )
        condition_cols = self.tree.feature[internal], self.tree.threshold[internal]
        return pa.table(
            [*node_cols, *condition_cols, *count_cols], column_names(SPLIT_SCHEMA)
        )


class _Tally(NamedTuple):
    """Sparse histograms for a set of nodes, sorted by node index (`places`) and slot. `counts` has a row per class."""

    places: np.ndarray
    slots: np.ndarray
    counts: np.ndarray

    def moved(self, index_map: np.ndarray) -> "_Tally":
        """Reindex the nodes with an order-preserving `index_map`, dropping empty slots and nodes mapped to -1."""
        node_idx = index_map.take(self.places)
        keep_idx = np.flatnonzero((node_idx >= 0) & (self.counts.sum(axis=0) > 0))
        return _Tally(
            node_idx.take(keep_idx),
            self.slots.take(keep_idx),
            self.counts.take(keep_idx, axis=1),
        )


class _ForestBuilder(NamedTuple):
    """Training logic for one fit. It is serialized to the executors, which run its methods on their partitions."""

    forest: RandomForest
    binning: Binning
    classes: int

    @property
    def histogram_shape(self) -> tuple[int, int]:
        """Shape of a node's histogram: for each slot, a row count per class followed by the cell count."""
        return self.classes + 1, self.binning.slots

    def split_large_nodes(
        self, cells_df: DataFrame, top_trees: list[_Branch], num_cells: int
    ) -> set[tuple[int, int]]:
        """Split until every open (still splittable) node fits in one task, and return the open (tree, node) pairs."""
        small_nodes = set()
        large_nodes = [(tree_id, 0) for tree_id in range(len(top_trees))]
        if num_cells <= self.forest.task_cells:
            return set(large_nodes)
        batch_size = max(1, ENTRIES_PER_PASS // math.prod(self.histogram_shape))
        while large_nodes:
            batch = large_nodes[:batch_size]
            large_nodes = large_nodes[batch_size:]
            for (tree_id, node), split, cell_counts in self.find_splits(
                cells_df, top_trees, batch
            ):
                children, is_open = self.split(
                    top_trees[tree_id], np.array([node]), split
                )
                for child, size in zip(
                    children[is_open].tolist(), cell_counts[is_open]
                ):
                    (
                        small_nodes.add
                        if size <= self.forest.task_cells
                        else large_nodes.append
                    )((tree_id, child))
        return small_nodes

    def find_splits(
        self,
        cells_df: DataFrame,
        top_trees: list[_Branch],
        nodes: Sequence[tuple[int, int]],
    ) -> Iterator[tuple[tuple[int, int], Splits, np.ndarray]]:
        """Yield each splittable (tree, node) pair with its best split and the cell count on each side.

        A node's partial histograms are merged in one task, which selects the split. Only the split is collected.
        """

        def build_partial_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partials = self.measure_nodes(top_trees, nodes, batches)
            if blocks := {
                node_idx: to_bytes(downcast_counts(hist.astype(int)))
                for node_idx, hist in partials
            }:
                yield pa.record_batch(
                    {
                        "place": pa.array(list(blocks), pa.int32()),
                        "block": list(blocks.values()),
                    }
                )

        def select_splits(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            histograms = defaultdict(lambda: np.zeros(self.histogram_shape))
            for batch in batches:
                for node_idx, block in zip(*batch.columns):
                    histograms[node_idx.as_py()] += from_bytes(block.as_py())
            for node_idx, histogram in histograms.items():
                tree_id, node = nodes[node_idx]
                (found, *split_fields, sides), cell_counts = self.split_histogram(
                    top_trees[tree_id], node, histogram
                )
                if found.all():
                    yield pa.record_batch(
                        [[node_idx], *split_fields, [sides.ravel()], [cell_counts]],
                        column_names(BEST_SPLIT_SCHEMA),
                    )

        num_tasks = compute_task_count(cells_df.sparkSession, len(nodes), 1, len(nodes))
        partials_df = cells_df.mapInArrow(
            build_partial_histograms, "place int, block binary"
        ).repartitionById(num_tasks, "place")
        for node_idx, *split_fields, sides, cell_counts in sorted(
            partials_df.mapInArrow(select_splits, BEST_SPLIT_SCHEMA).collect()
        ):
            split = Splits(
                *(np.array([value]) for value in (True, *split_fields)),
                np.reshape(sides, (2, -1)),
            )
            yield nodes[node_idx], split, np.array(cell_counts)

    def grow_branches(
        self,
        cells_df: DataFrame,
        top_trees: list[_Branch],
        open_nodes: set[tuple[int, int]],
    ) -> DataFrame:
        """Build each open node's subtree from its bootstrap cells, and union its splits with those of `top_trees`."""
        roots = sorted(open_nodes)
        root_index = {root: idx for idx, root in enumerate(roots)}

        def route_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for tree_id, sample in self.bootstraps(batches, range(len(top_trees))):
                compact, leaf_groups = downcast_counts(sample), iter_group_indices(
                    downcast_counts(top_trees[tree_id].tree.leaves(sample))
                )
                if rows_by_root := {
                    root_index[tree_id, n]: rows
                    for n, rows in leaf_groups
                    if (tree_id, n) in root_index
                }:
                    blocks = [
                        to_bytes(compact.take(rows, axis=0))
                        for rows in rows_by_root.values()
                    ]
                    yield pa.record_batch(
                        {
                            "place": pa.array(list(rows_by_root), pa.int32()),
                            "block": blocks,
                        }
                    )

        def build_subtree(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
            tree_id, node = roots[key[0].as_py()]
            branch = _Branch(
                tree_id,
                top_trees[tree_id].paths[node],
                top_trees[tree_id].priorities[node],
            )
            self.grow(
                branch,
                np.vstack([from_bytes(block) for block in group["block"].to_pylist()]),
            )
            return branch.splits()

        spark = cells_df.sparkSession
        blocks_df = cells_df.mapInArrow(route_cells, "place int, block binary")
        blocks_df = blocks_df.repartitionById(
            compute_task_count(spark, len(roots), 1, MAX_BRANCHES_PER_TASK), "place"
        )
        top_splits_df = spark.createDataFrame(
            pa.concat_tables(top.splits() for top in top_trees).combine_chunks()
        )
        return (
            blocks_df.groupBy("place")
            .applyInArrow(build_subtree, SPLIT_SCHEMA)
            .union(top_splits_df)
        )

    def assemble(self, splits_df: DataFrame) -> dict[int, CountingTree]:
        """Return the trees that have splits, by tree ID. Executors assemble them, so only the model is collected."""

        def build_tree(tree_splits: pa.Table) -> pa.Table:
            tree = _assemble_tree(tree_splits.sort_by("path"), self.classes)
            return pa.table(
                {"tree": tree_splits["tree"][:1], **CountingTree.as_columns([tree])}
            )

        table = (
            splits_df.groupBy("tree")
            .applyInArrow(build_tree, f"tree bigint, {COUNTING_SCHEMA}")
            .toArrow()
        )
        return dict(zip(table["tree"].to_pylist(), CountingTree.from_rows(table)))

    def bootstraps(
        self, batches: Iterable[pa.RecordBatch], tree_ids: Iterable[int]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each tree's bootstrap sample of a partition. Per-row Poisson draws sum to a single draw per cell."""
        if not (matrices := [as_matrix(batch) for batch in batches if len(batch)]):
            return
        cells = np.vstack(matrices)
        cells = cells[cells[:, -1].argsort()]
        keys = np.ravel_multi_index(
            cells[:, :-1].T, (*self.binning.sizes, self.classes)
        )
        fraction = self.forest.bootstrap_share
        counts = np.empty(len(cells), int)
        cdfs = [
            (slice(rows[0], rows[-1] + 1), *_poisson_cdf(fraction * size))
            for size, rows in iter_group_indices(cells[:, -1])
        ]
        for tree_id in tree_ids:
            uniforms = _hash_to_uniform(self.forest.seed, tree_id, keys)
            for rows, min_count, cdf in cdfs:
                counts[rows] = min_count + cdf.searchsorted(uniforms[rows] * cdf[-1])
            rows = np.flatnonzero(counts > 0)
            sample = cells.take(rows, axis=0)
            sample[:, -1] = counts.take(rows)
            yield tree_id, sample

    def measure_nodes(
        self,
        top_trees: list[_Branch],
        nodes: Sequence[tuple[int, int]],
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the index and partial histogram of each (tree, node) pair that has cells in this partition."""
        node_index = {pair: idx for idx, pair in enumerate(nodes)}
        num_slots = self.binning.slots
        for tree_id, sample in self.bootstraps(
            batches, sorted({tree_id for tree_id, _ in nodes})
        ):
            for node, rows in iter_group_indices(
                downcast_counts(top_trees[tree_id].tree.leaves(sample))
            ):
                if (tree_id, node) in node_index:
                    fields = sample.take(rows, axis=0).T.copy()
                    columns = fields[:-2] + self.binning.first_slots[:, None]
                    counts = self.count(fields, columns, num_slots), np.bincount(
                        columns.ravel(), minlength=num_slots
                    )
                    yield node_index[tree_id, node], np.vstack(counts)

    def split_histogram(
        self, branch: _Branch, node: int, histogram: np.ndarray
    ) -> tuple[Splits, np.ndarray]:
        """Return a node's best split and the cell count on each side."""
        slots = np.flatnonzero(histogram[-1])
        split = self.best_splits(
            branch,
            np.array([node]),
            _Tally(np.zeros_like(slots), slots, histogram[:-1, slots]),
        )
        prefix_sums = np.append(0, np.cumsum(histogram[-1]))
        offset = self.binning.first_slots[split.feature]
        left_count = prefix_sums[offset + split.threshold + 1] - prefix_sums[offset]
        return split, np.append(
            left_count, prefix_sums[self.binning.sizes[0]] - left_count
        )

    def grow(self, branch: _Branch, cells: np.ndarray) -> None:
        """Grow a subtree from in-memory cells, level by level, in batches of bounded histogram size."""
        slots = np.arange(self.binning.slots)
        root = np.zeros(1, int)
        counts = self.count(
            cells.T, map(np.add, cells.T, self.binning.first_slots), len(slots)
        )
        stack = [
            (
                root,
                _Tally(np.zeros_like(slots), slots, counts).moved(root),
                cells,
                root.repeat(len(cells)),
            )
        ]
        while stack:
            stack += self.descend(branch, *stack.pop())

    def descend(
        self,
        branch: _Branch,
        nodes: np.ndarray,
        histogram: _Tally,
        cells: np.ndarray,
        node_idx: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, _Tally, np.ndarray, np.ndarray]]:
        """Split `nodes`, and yield (nodes, histogram, cells, node_idx) for each batch of their open children.

        `node_idx` maps each cell to its index in `nodes`, or to the sentinel -1 if it belongs to none of them.
        """
        splits = self.best_splits(branch, nodes, histogram)
        children, is_open = self.split(branch, nodes, splits)
        if not is_open.any():
            return
        parents = np.flatnonzero(splits.found)
        row_counts = splits.sides.sum(axis=1)
        feature = np.zeros(len(nodes) + 1, int)
        left_is_smaller = np.zeros(len(nodes) + 1, bool)
        threshold = np.full(len(nodes) + 1, np.iinfo(cells.dtype).max, cells.dtype)
        feature[parents], threshold[parents] = splits.feature, splits.threshold
        left_is_smaller[parents] = row_counts[::2] < row_counts[1::2]
        feature_bins = cells.take(
            feature.take(node_idx) + np.arange(0, cells.size, cells.shape[1])
        )
        in_smaller = (feature_bins > threshold.take(node_idx)) != left_is_smaller.take(
            node_idx
        )
        smaller_idx = np.flatnonzero(in_smaller)
        smaller_counts = self.count_within(
            histogram, cells.take(smaller_idx, axis=0).T, node_idx.take(smaller_idx)
        )

        # The larger child inherits its parent's index, and the smaller children are appended in the same order.
        hist_nodes = np.append(histogram.places, histogram.places + len(nodes))
        counts = [histogram.counts - smaller_counts, smaller_counts]
        child_hist = _Tally(hist_nodes, np.tile(histogram.slots, 2), np.hstack(counts))
        child_idx = node_idx + in_smaller * len(nodes)
        open_children = np.full((2, len(nodes)), -1)
        siblings = np.where(is_open, children, -1).reshape(-1, 2).T
        open_children[:, parents] = np.where(
            left_is_smaller[parents], siblings[::-1], siblings
        )
        open_idx = np.flatnonzero(open_children >= 0)
        batch_bounds = (
            [open_idx.searchsorted(len(nodes))]
            if child_hist.counts.size > ENTRIES_PER_PASS
            else []
        )
        for batch in filter(len, np.split(open_idx, batch_bounds)):
            index_map = np.full(open_children.size + 1, -1)
            index_map[batch] = np.arange(len(batch))
            batch_cells = cells
            node_idx = index_map.take(child_idx)
            if np.count_nonzero(node_idx < 0) > IDLE_SHARE * len(cells):
                active_idx = np.flatnonzero(node_idx >= 0)
                batch_cells = cells.take(active_idx, axis=0)
                node_idx = node_idx.take(active_idx)
            yield open_children.take(batch), child_hist.moved(
                index_map
            ), batch_cells, node_idx

    def count(
        self, fields: np.ndarray, columns: Iterable[np.ndarray], width: int
    ) -> np.ndarray:
        """Sum transposed cells into a (classes, `width`) histogram. Each cell adds to one column per feature."""
        offsets = fields[-2].astype(int) * width
        row_counts = fields[-1].astype(float)
        counts = np.zeros(self.classes * width)
        for column in columns:
            np.add.at(counts, offsets + column, row_counts)
        return counts.reshape(-1, width)

    def count_within(
        self, histogram: _Tally, fields: np.ndarray, node_idx: np.ndarray
    ) -> np.ndarray:
        """Return the contribution of a transposed subset of cells to `histogram.counts`."""
        num_slots = self.binning.slots
        width = len(histogram.slots)
        column_index = np.empty((histogram.places[-1] + 1) * num_slots, np.int32)
        offsets = node_idx * num_slots
        column_index[histogram.places * num_slots + histogram.slots] = np.arange(width)
        columns = (
            column_index[first:].take(offsets + bins)
            for first, bins in zip(self.binning.first_slots, fields)
        )
        return self.count(fields, columns, width)

    def best_splits(
        self, branch: _Branch, nodes: np.ndarray, histogram: _Tally
    ) -> Splits:
        """Find each node's best split by Gini gain, sampling sqrt(num_features) of the features that can split it."""
        num_features = len(self.binning.edges)
        segment_ids = histogram.places * num_features + np.repeat(
            np.arange(num_features), self.binning.sizes
        ).take(histogram.slots)
        starts = segment_ids.searchsorted(np.arange(len(nodes) * num_features))
        total = (
            np.add.reduceat(histogram.counts, starts[::num_features], axis=1)
            / num_features
        )
        left = histogram.counts.copy()
        left[:, starts[1:]] -= total.repeat(num_features, axis=1)[:, :-1]
        np.cumsum(left, axis=1, out=left)
        right = total.take(histogram.places, axis=1) - left
        (left_score, left_rows), (right_score, right_rows), (parent_score, _) = map(
            _purity, (left, right, total)
        )
        is_valid = np.minimum(left_rows, right_rows) >= max(
            1, self.forest.min_leaf_rows
        )
        gain = np.where(
            is_valid, left_score + right_score - parent_score.take(histogram.places), 0
        )

        best_gain = np.maximum.reduceat(gain, starts)
        best_idx = np.minimum.reduceat(
            np.where(
                gain == best_gain.take(segment_ids), np.arange(len(gain)), len(gain)
            ),
            starts,
        )
        best_gain = best_gain.reshape(-1, num_features)
        uniforms = _hash_to_uniform(
            self.forest.seed,
            branch.number,
            branch.paths[nodes, None],
            np.arange(num_features),
        )
        best_gain[
            (uniforms + (best_gain <= MIN_GAIN)).argsort(axis=1).argsort(axis=1)
            >= math.isqrt(num_features)
        ] = 0
        found = best_gain.max(axis=1) > MIN_GAIN
        feature = best_gain.argmax(axis=1)[found]
        split_idx = best_idx.reshape(-1, num_features)[found, feature]
        sides = np.vstack([left[:, split_idx], right[:, split_idx]]).T.reshape(
            -1, self.classes
        )
        return Splits(
            found,
            feature,
            histogram.slots[split_idx] - self.binning.first_slots[feature],
            gain[split_idx],
            sides,
        )

    def split(
        self, branch: _Branch, nodes: np.ndarray, splits: Splits
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the splits, and return the children with a mask of those that can be split further."""
        children = branch.split(nodes, splits)
        row_counts = splits.sides.sum(axis=1)
        is_open = (row_counts >= 2 * self.forest.min_leaf_rows) & (
            branch.paths[children] < 1 << self.forest.max_depth
        )
        return children, is_open & (
            branch.priorities[children]
            >= branch.least_priority(self.forest.max_leaves - 1)
        )


def _purity(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the weighted Gini purity (sum of squares / row count) and row count of each column of class counts."""
    row_counts = counts.sum(axis=0)
    return np.einsum("ks,ks->s", counts, counts) / np.maximum(row_counts, 1), row_counts


def _assemble_tree(splits: pa.Table, num_classes: int) -> CountingTree:
    """Build a tree from splits sorted by path."""
    internal_paths = splits["path"].to_numpy()
    paths = np.append(1, 2 * internal_paths[:, None] + [0, 1])
    feature = np.zeros_like(paths)
    threshold = np.full_like(paths, NO_THRESHOLD)
    left = np.arange(len(paths))
    internal = np.searchsorted(paths, internal_paths)
    feature[internal], threshold[internal], left[internal] = (
        splits["feature"],
        splits["threshold"],
        np.arange(1, len(paths), 2),
    )
    label_lists, counts = (
        splits[name].combine_chunks() for name in ("labels", "counts")
    )
    side, labels = np.divmod(label_lists.flatten().to_numpy(), num_classes)
    nodes = 1 + 2 * label_lists.value_parent_indices().to_numpy() + side
    is_leaf = threshold[nodes] == NO_THRESHOLD
    sizes = np.bincount(nodes[is_leaf], minlength=len(paths))
    return CountingTree(
        feature,
        threshold,
        left,
        counts.flatten().to_numpy()[is_leaf],
        labels[is_leaf],
        sizes,
        num_classes,
    )


def _hash_to_uniform(*keys: int | np.ndarray) -> np.ndarray:
    """Hash each combination of integer keys to a uniform value in [0, 1)."""
    bits = np.ones(1, np.uint64)
    for key in keys:
        bits = splitmix64(bits + np.asarray(key).astype(np.uint64))
    return (bits >> 11) / float(1 << 53)


def _poisson_cdf(mean: float) -> tuple[int, np.ndarray]:
    """Return the smallest count with non-negligible probability, and the unnormalized Poisson CDF from that count."""
    half_width = 10 * math.sqrt(mean) + 10
    counts = np.arange(max(0, int(mean - half_width)), int(mean + half_width))
    log_pmf = np.append(0, np.cumsum(np.log(mean / counts[1:])))
    return counts[0], np.cumsum(np.exp(log_pmf - log_pmf.max()))

"""Multiclass gradient-boosted trees. MLlib's implementation only supports binary classification.

Each round adds one tree whose leaves hold a Newton step on the softmax loss for every class. Rows are aggregated
into cells, one per distinct combination of feature bins. All trees share their top levels (the trunk), which split
the cells into regions at median bins, and differ only in the subtrees below. The gradients in a region therefore
depend only on that region's subtrees, so each region is trained in its own task for many rounds. The resulting
model is identical to one trained with synchronisation after every round.

Regions synchronise only for early stopping, which uses the sum of their validation losses in each round.

Class weights give a rare class the same total weight as a common one without adding information: the variance of a
class's residuals grows with its weight. Splits therefore divide each class's gain by its weight, and leaves damp its
step by it. Otherwise the trees overfit individual rare rows, and training stops before the other classes are learned.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wherewhen.functions.basics import collection_literal
from wherewhen.models.classifier import TrainingSet
from wherewhen.models.trees import (
    NODE_SCHEMA,
    Binning,
    Tree,
    TreeEnsemble,
    best_splits,
    softmax,
    sum_leaf_values,
)
from wherewhen.operators.blocks import as_matrix, sum_by_group
from wherewhen.operators.sampling import balanced_weights
from wherewhen.runtime import Counted, checkpoint_and_count
from wherewhen.settings import SEED

BRANCH_SCHEMA = f"{NODE_SCHEMA}, round bigint, region int, loss double, weight double"


class BoostedTrees(NamedTuple):
    """Hyperparameters for a gradient-boosted tree model.

    Each region holds at most roughly `region_cells` cells, and each subtree adds up to `depth` levels to the trunk.
    One in `held_out_one_in` training rows is held out for early stopping: training ends once `patience` iterations
    together reduce the validation loss by less than `tolerance`. With `balanced`, all classes have equal total
    weight, and a leaf that expects `damping_rows` rows of a class takes about half that class's step.
    `rounds_per_job` sets the number of rounds per Spark job and does not affect the fitted trees.
    """

    balanced: bool = False
    learning_rate: float = 0.1
    max_iterations: int = 300
    depth: int = 3
    region_cells: int = 6_500
    min_leaf_rows: int = 20
    l2: float = 1.0
    damping_rows: float = 10.0
    bins: int = 64
    held_out_one_in: int = 10
    patience: int = 10
    tolerance: float = 1e-7
    seed: int = SEED
    rounds_per_job: int = 75

    def fit(self, training: TrainingSet) -> TreeEnsemble:
        """Aggregate rows into cells and fit the ensemble. The first tree is a single leaf with the log class priors."""
        sizes = training.label_sizes
        binning = training.lattice().binning(self.bins)
        weights = balanced_weights(dict(enumerate(sizes))) if self.balanced else {}
        booster = _Booster(
            self,
            binning,
            np.array([weights.get(label, 1.0) for label in range(len(sizes))]),
        )
        trunk, cells_df = self._cut_regions(
            self._count_cells(training, binning), binning
        )
        partitioned_df = cells_df.repartitionById(len(trunk.leaf_nodes), "region")

        trees = [
            Tree.leaf(
                np.log(np.maximum(booster.class_weights * sizes / sum(sizes), 1e-12))
            )
        ]
        losses = []
        while not self._is_finished(losses):
            num_rounds = min(self.rounds_per_job, self.max_iterations - len(losses))
            subtrees = booster.boost_regions(partitioned_df, trees, num_rounds)
            for tree, loss in _assemble_trees(trunk, subtrees, num_rounds):
                if not self._is_finished(losses):
                    trees.append(tree)
                    losses.append(loss)
        return TreeEnsemble(binning, trees, boosted=True)

    def _is_finished(self, losses: Sequence[float]) -> bool:
        """Return True at `max_iterations`, or if the loss has plateaued after at least `2 * patience` rounds."""
        patience = self.patience
        has_stalled = (
            len(losses) >= 2 * patience
            and min(losses[-patience:]) > losses[-patience - 1] - self.tolerance
        )
        return has_stalled or len(losses) >= self.max_iterations

    def _count_cells(self, training: TrainingSet, binning: Binning) -> Counted:
        """Return one row per cell with its bins and `tallies` of (held_out, label, count), at most two per class."""
        held_out = F.expr(
            f"int(pmod(hash({self.seed}, row_id), {self.held_out_one_in}) = 0) AS held_out"
        )
        counts_df = training.rows.groupBy(
            *binning.columns(training.features), held_out, "label"
        ).count()
        tallies = F.expr(
            "flatten(collect_list(array(held_out, label, count))) AS tallies"
        )
        return checkpoint_and_count(
            counts_df.groupBy(counts_df.columns[:-3]).agg(tallies)
        )

    def _cut_regions(self, cells: Counted, binning: Binning) -> tuple[Tree, DataFrame]:
        """Build the trunk and assign each cell a `region`. Each level bisects the feature with the most bins left."""
        cells_df = cells.rows.withColumn("region", F.lit(0))
        levels = []
        bins_left = binning.sizes.astype(float)
        for level in range(
            max(1, math.ceil(math.log2(cells.size / self.region_cells)))
        ):
            feature = int(bins_left.argmax())
            bins_left[feature] /= 2
            median_bin = F.expr(
                f"least(int(median(bin_{feature})), max(bin_{feature}) - 1)"
            )
            median_by_region = dict(
                cells_df.groupBy("region").agg(median_bin).collect()
            )
            thresholds = [median_by_region.get(region, 0) for region in range(2**level)]
            is_above = F.col(f"bin_{feature}") > F.get(
                collection_literal(thresholds, "array<int>"), "region"
            )
            cells_df = cells_df.withColumn(
                "region", 2 * F.col("region") + is_above.cast("int")
            )
            levels.append((feature, thresholds))
        return Tree.complete(levels), cells_df


class _Booster(NamedTuple):
    """Training logic for one fit. It is serialised to the executors, which run it on each region's cells."""

    settings: BoostedTrees
    binning: Binning
    class_weights: np.ndarray

    @property
    def damping(self) -> np.ndarray:
        """Per-class regularisation term added to a leaf's Hessian sum."""
        settings = self.settings
        return settings.l2 + self.class_weights * (
            settings.damping_rows if settings.balanced else 0
        )

    def boost_regions(
        self, cells_df: DataFrame, trees: Sequence[Tree], num_rounds: int
    ) -> pa.Table:
        """Run `boost` on every region in one Spark job. Only the fitted subtrees and their losses are collected."""

        def boost_region(region_cells: pa.Table) -> pa.Table:
            return self.boost(trees, num_rounds, region_cells)

        return (
            cells_df.groupBy("region")
            .applyInArrow(boost_region, BRANCH_SCHEMA)
            .toArrow()
        )

    def boost(
        self, trees: Sequence[Tree], num_rounds: int, cells: pa.Table
    ) -> pa.Table:
        """Continue boosting one region from `trees`, returning each new round's subtree and validation loss."""
        bins, (counts, held_out_counts) = self.tallies(cells)
        observed = counts * self.class_weights
        held_out = held_out_counts * self.class_weights
        sizes = np.vstack([observed.sum(axis=1), counts.sum(axis=1)])
        held_out_idx = np.nonzero(held_out)
        scores = sum_leaf_values(trees, bins)
        subtrees = []
        losses = []
        probability = softmax(scores)
        for _ in range(num_rounds):
            expected = sizes[0, :, None] * probability
            subtree, leaf_ids = self.grow(
                bins, observed - expected, expected * (1 - probability), sizes
            )
            scores += subtree.value.take(leaf_ids, axis=0)
            probability = softmax(scores)
            subtrees.append(subtree)
            losses.append(
                -held_out[held_out_idx]
                @ np.log(np.maximum(probability[held_out_idx], 1e-15))
            )
        keys = {
            "round": np.arange(num_rounds),
            "region": pa.repeat(cells["region"][0], num_rounds),
        }
        return pa.table(
            Tree.as_columns(subtrees)
            | keys
            | {"loss": losses, "weight": [held_out.sum()] * num_rounds}
        )

    def tallies(self, cells: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the cells' bins in deterministic order, and the training and held-out counts by cell and class."""
        bin_columns = cells.column_names[: len(self.binning.edges)]
        cells = cells.sort_by([(name, "ascending") for name in bin_columns])
        tallies = cells["tallies"].combine_chunks()
        held_out, label, count = tallies.flatten().to_numpy().reshape(-1, 3).T
        counts = np.zeros((2, len(cells), len(self.class_weights)))
        counts[held_out, tallies.value_parent_indices().to_numpy()[::3], label] = count
        return as_matrix(cells.select(bin_columns)).astype(int), counts

    def grow(
        self,
        bins: np.ndarray,
        residual: np.ndarray,
        hessian: np.ndarray,
        sizes: np.ndarray,
    ) -> tuple[Tree, np.ndarray]:
        """Fit a subtree to the residuals and return it with each cell's leaf index.

        `sizes` holds each cell's total weight and row count.
        """
        settings = self.settings
        class_scale = np.sqrt(self.class_weights)
        stats = np.ascontiguousarray(np.vstack([(residual / class_scale).T, sizes]))
        subtree, node_ids = Tree.leaf(np.zeros(residual.shape[1])), np.zeros(
            len(bins), int
        )
        active_nodes = subtree.leaf_nodes
        for _ in range(settings.depth):
            node_positions = np.full(len(subtree.left), len(active_nodes))
            node_positions[active_nodes] = np.arange(len(active_nodes))
            histogram = self.histogram(
                bins, node_positions[node_ids], len(active_nodes), stats
            )
            splits = best_splits(
                histogram, self.binning, (0, max(1, settings.min_leaf_rows))
            )
            active_nodes = subtree.split(active_nodes, splits, splits.sides[:, :-2])
            node_ids = subtree.step(bins, node_ids)
        residual_sum, hessian_sum = (
            sum_by_group(node_ids, x, len(subtree.left))
            for x in (stats[:-2], hessian.T)
        )
        subtree.value = (
            settings.learning_rate
            * residual_sum
            * class_scale
            / (hessian_sum + self.damping)
        )
        return subtree, node_ids

    def histogram(
        self,
        bins: np.ndarray,
        node_positions: np.ndarray,
        num_nodes: int,
        stats: np.ndarray,
    ) -> np.ndarray:
        """Sum `stats` per active node and feature bin. Cells in finished leaves go to an extra, discarded position."""
        per_feature = [
            sum_by_group(
                node_positions * size + bin_ids, stats, (num_nodes + 1) * size
            ).reshape(num_nodes + 1, size, -1)
            for bin_ids, size in zip(bins.T, self.binning.sizes)
        ]
        return np.concatenate(per_feature, axis=1)[:num_nodes]


def _assemble_trees(
    trunk: Tree, subtrees: pa.Table, rounds: int
) -> Iterator[tuple[Tree, float]]:
    """Attach each round's subtrees to the trunk, yielding the full tree and its mean validation loss."""
    subtrees, num_regions = (
        subtrees.sort_by([("round", "ascending"), ("region", "ascending")]),
        len(subtrees) // rounds,
    )
    for rows in (
        subtrees.slice(start, num_regions)
        for start in range(0, len(subtrees), num_regions)
    ):
        loss, weight = (rows[name].to_numpy().sum() for name in ("loss", "weight"))
        yield trunk.grafted(
            dict(zip(rows["region"].to_pylist(), Tree.from_rows(rows)))
        ), (loss / weight if weight else 0.0)

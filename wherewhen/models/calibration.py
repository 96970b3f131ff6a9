"""Probability calibration, so that a classifier's probabilities match the observed class frequencies.

Applies temperature scaling with a per-class bias: log probabilities get one shared factor and an offset per class
(Guo et al., 2017). The offsets compensate for class weights, and the factor corrects over- or underconfidence.

Rows that are indistinguishable to the classifier are aggregated into cells first, so for tree models the cost of
each optimisation step is independent of the row count.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wherewhen.functions.ranking import category_to_label
from wherewhen.models.classifier import Classifier, Model
from wherewhen.models.evaluation import MIN_PROBABILITY
from wherewhen.models.trees import softmax
from wherewhen.operators.blocks import as_lists, lists_to_matrix, summed
from wherewhen.operators.classes import is_one_of
from wherewhen.runtime import pin

MAX_NEWTON_STEPS = 50
TOLERANCE = 1e-6

# Weak L2 penalty towards the identity calibration, so the solution is unique when the data underdetermines it.
RIDGE = 0.01


class CalibratedModel(NamedTuple):
    """A base model with the `factor` and `offsets` that calibrate its log probabilities."""

    base: Model
    factor: float
    offsets: Sequence[float]

    def scoring(self, features: Sequence[str]) -> list[dict[str, Column]]:
        return [*self.base.scoring(features), *self.correction()]

    def cell(self, features: Sequence[str]) -> list[Column]:
        return self.base.cell(features)

    def correction(self) -> list[dict[str, Column]]:
        """Return the scoring steps that replace the base model's `probability` with the calibrated one."""
        factor = self.factor
        offsets = np.array(self.offsets)

        @F.arrow_udf("array<double>")
        def corrected_probability(probability: pa.Array) -> pa.Array:
            return as_lists(
                softmax(
                    factor * _log_probabilities(probability, len(offsets)) + offsets
                )
            )

        return [{"probability": corrected_probability("probability")}]


def calibrate(classifier: Classifier, rows: DataFrame) -> Classifier:
    """Calibrate by minimising log loss on `rows`, which must be held out from training. One pass per Newton step."""
    num_classes = len(classifier.classes)
    cells_df = classifier.score_cells(rows.filter(is_one_of(classifier.classes)))
    parameters = identity = np.append(1.0, np.zeros(num_classes))
    step, best_loss = np.zeros_like(identity), np.inf
    labels = F.transform(
        "tallies", lambda tally: category_to_label(tally.category, classifier.classes)
    )
    labelled_df = pin(
        cells_df.select(
            "probability", labels.alias("labels"), F.col("tallies.n").alias("counts")
        )
    )
    for _ in range(MAX_NEWTON_STEPS):
        candidate = parameters + step
        loss, gradient, hessian = _loss_and_derivatives(labelled_df, candidate)
        loss += RIDGE * np.square(candidate - identity).sum() / 2
        if loss <= best_loss:
            parameters, best_loss = candidate, loss
            step = -np.linalg.solve(
                hessian + RIDGE * np.eye(len(candidate)),
                gradient + RIDGE * (candidate - identity),
            )
        else:
            step /= 2
        if np.abs(step).max() < TOLERANCE:
            break
    # Round for reproducibility: the last digits depend on floating-point summation order.
    factor, *offsets = parameters.round(5).tolist()
    return replace(classifier, model=CalibratedModel(classifier.model, factor, offsets))


def _log_probabilities(probability: pa.ListArray, classes: int) -> np.ndarray:
    return np.log(np.maximum(lists_to_matrix(probability, classes), MIN_PROBABILITY))


def _loss_and_derivatives(
    cells: DataFrame, parameters: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the loss, gradient and Hessian in a single pass."""
    size = len(parameters)
    sums = summed(
        cells,
        partial(_batch_loss_and_derivatives, parameters),
        np.zeros(1 + size + size**2),
    )
    return sums[0], sums[1 : 1 + size], sums[1 + size :].reshape(size, size)


def _batch_loss_and_derivatives(
    parameters: np.ndarray, cells: pa.RecordBatch
) -> np.ndarray:
    """Return one batch's contribution to the loss, gradient and Hessian as a flat vector."""
    log_probs = _log_probabilities(cells["probability"], len(parameters) - 1)
    labels = cells["labels"]
    observed = np.zeros_like(log_probs)
    observed[labels.value_parent_indices().to_numpy(), labels.flatten().to_numpy()] = (
        cells["counts"].flatten()
    )
    logits = parameters[0] * log_probs + parameters[1:]
    logits -= logits.max(axis=1, keepdims=True)
    exp_logits = np.exp(logits)
    normaliser = exp_logits.sum(axis=1, keepdims=True)
    probs = exp_logits / normaliser
    loss = (observed * (np.log(normaliser) - logits)).sum()
    expected = observed.sum(axis=1, keepdims=True) * probs
    logit_grad = expected - observed
    centred = log_probs - (probs * log_probs).sum(axis=1, keepdims=True)
    cross_terms = (expected * centred).sum(axis=0)
    offset_block = np.diag(expected.sum(axis=0)) - expected.T @ probs
    hessian = np.block(
        [
            [(expected * centred**2).sum(), cross_terms],
            [cross_terms[:, None], offset_block],
        ]
    )
    return np.hstack(
        [loss, (logit_grad * log_probs).sum(), logit_grad.sum(axis=0), hessian.ravel()]
    )

"""Cumulative-link (proportional odds) ordinal regression on a bounded sample of sparse rows."""

import logging
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wherewhen.operators.blocks import sum_by_group, summed

log = logging.getLogger(__name__)

# The fit has converged when a step's predicted relative decrease in loss is below this value.
TOLERANCE = 1e-6
MOST_PASSES = 2_000
REMEMBERED_STEPS = 30
LONGEST_STEP = 4.0


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, ordered by row."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> "SparseRows":
        """Build the matrix from a table with the list columns `columns` and `values`."""
        columns = rows["columns"].combine_chunks()
        values = rows["values"].combine_chunks()
        return cls(
            *map(
                np.asarray,
                (pc.list_parent_indices(columns), columns.flatten(), values.flatten()),
            )
        )

    def times(self, weights: np.ndarray, rows: int) -> np.ndarray:
        """Return the matrix-vector product with `weights`."""
        return np.bincount(self.row, self.value * weights[self.column], rows)

    def sums_and_slopes(
        self,
        weights: np.ndarray,
        thresholds: np.ndarray,
        ranks: np.ndarray,
        row_weights: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each row's linear score, and the loss gradient and Hessian diagonal with respect to the weights."""
        scores = self.times(weights, len(ranks))
        lower_grad, upper_grad = iter_gradient_terms(
            scores, thresholds, ranks, row_weights
        )
        row_hessians = _hessian_term(lower_grad, row_weights) + _hessian_term(
            upper_grad, row_weights
        )
        terms = (
            self.value * (upper_grad - lower_grad)[self.row],
            np.square(self.value) * row_hessians[self.row],
        )
        return scores, *sum_by_group(self.column, terms, len(weights)).T


class DistributedSparseRows(NamedTuple):
    """`SparseRows` backed by a DataFrame. A row's index is the position of its `draw` in the sorted `draws`."""

    rows: DataFrame
    draws: np.ndarray

    def sums_and_slopes(
        self,
        weights: np.ndarray,
        thresholds: np.ndarray,
        ranks: np.ndarray,
        row_weights: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute `SparseRows.sums_and_slopes` in a single pass over the DataFrame."""
        draws = self.draws

        def compute_batch_totals(batch: pa.RecordBatch) -> np.ndarray:
            indices = np.searchsorted(draws, batch["draw"].to_numpy())
            matrix = SparseRows.of(pa.table(batch))
            scores, *derivatives = matrix.sums_and_slopes(
                weights, thresholds, ranks[indices], row_weights[indices]
            )
            return np.concatenate(
                [np.bincount(indices, scores, len(draws)), *derivatives]
            )

        totals = summed(
            self.rows, compute_batch_totals, np.zeros(len(draws) + 2 * len(weights))
        )
        return totals[: len(draws)], *np.split(totals[len(draws) :], 2)


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """For each score, return P(rank >= k) for every rank k starting at 0, followed by a trailing 0."""
    return (1 + np.tanh((scores[:, None] - _pad_thresholds(thresholds)) / 2)) / 2


def iter_gradient_terms(
    scores: np.ndarray,
    thresholds: np.ndarray,
    ranks: np.ndarray,
    row_weights: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield the per-row lower and upper threshold terms, whose difference is the log-likelihood gradient by score."""
    return (
        row_weights * (1 + np.tanh(excess / 2)) / 2
        for excess in _threshold_violations(scores, thresholds, ranks)
    )


def fit_cumulative_link(
    features: SparseRows | DistributedSparseRows,
    columns: int,
    ranks: np.ndarray,
    row_weights: np.ndarray,
    penalty: float,
    start: tuple[np.ndarray, np.ndarray] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit non-negative weights and ascending thresholds by penalized maximum likelihood.

    Each weight incurs an elastic-net penalty of `penalty * (w + w**2 / 2)`. The gaps between thresholds are
    fitted in log space, which keeps the thresholds ordered. Every rank up to the highest must occur in `ranks`.
    To warm-start, pass the weights and thresholds of a similar fit as `start`.
    """
    rank_weights = np.bincount(ranks, row_weights)

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[:columns], np.cumsum(
            np.append(params[columns], np.exp(params[columns + 1 :]))
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        (weights, thresholds), gaps = unpack_params(params), np.exp(
            params[columns + 1 :]
        )
        scores, grad, hess_diag = features.sums_and_slopes(
            weights, thresholds, ranks, row_weights
        )
        # Factor P(rank = k) as P(rank >= k) * (1 - P(rank > k)) * gap_factor so that its log cannot underflow.
        gap_factor = -np.expm1(-gaps)
        inner_weights = rank_weights[1:-1]
        loss = row_weights @ np.logaddexp(
            0, _threshold_violations(scores, thresholds, ranks)
        ).sum(axis=0) - inner_weights @ np.log(gap_factor)

        lower_grad, upper_grad = iter_gradient_terms(
            scores, thresholds, ranks, row_weights
        )
        shift_grad = _sum_by_threshold_shift(
            ranks, lower_grad, -upper_grad
        ) - np.append(0, inner_weights * (1 - gap_factor) / gap_factor)
        shift_hess = _sum_by_threshold_shift(
            ranks,
            _hessian_term(lower_grad, row_weights),
            _hessian_term(upper_grad, row_weights),
        )
        shift_hess = shift_hess + np.append(
            0, inner_weights * (1 - gap_factor) / gap_factor**2
        )
        jacobian = np.append(1, gaps)
        return (
            loss + penalty * (weights.sum() + weights @ weights / 2),
            np.append(grad + penalty * (1 + weights), shift_grad * jacobian),
            np.append(hess_diag, shift_hess * jacobian**2) + penalty,
        )

    cdf = np.cumsum(rank_weights)[:-1] / rank_weights.sum()
    weights, thresholds = start or (np.zeros(columns), np.log(cdf / (1 - cdf)))
    lower_bounds = np.append(np.zeros(columns), np.full(len(thresholds), -np.inf))
    return unpack_params(
        _minimise_lbfgs(
            objective,
            np.hstack([weights, thresholds[0], np.log(np.diff(thresholds))]),
            lower_bounds,
        )
    )


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple],
    params: np.ndarray,
    lower_bounds: np.ndarray,
) -> np.ndarray:
    """Run projected L-BFGS (Nocedal, 1980). `objective` returns the loss, gradient and Hessian diagonal."""
    (loss, grad, hess_diag), history, step_size = (
        objective(params),
        deque(maxlen=REMEMBERED_STEPS),
        1.0,
    )
    for _ in range(MOST_PASSES):
        is_free, step = (params > lower_bounds) | (grad < 0), np.zeros_like(params)
        step[is_free] = -step_size * _lbfgs_direction(
            grad[is_free], hess_diag[is_free], [pair[:, is_free] for pair in history]
        )
        if -grad @ step < TOLERANCE * max(loss, 1):
            return params
        candidate = np.maximum(
            params + step * min(1, step_size * LONGEST_STEP / np.abs(step).max()),
            lower_bounds,
        )
        new_loss, new_grad, _ = evaluation = objective(candidate)
        if new_loss < loss:
            history.append(np.stack([candidate - params, new_grad - grad]))
            params, (loss, grad, hess_diag), step_size = candidate, evaluation, 1.0
        else:
            step_size /= 4
    log.warning("The ordinal fit had not converged after %s passes", MOST_PASSES)
    return params


def _lbfgs_direction(
    grad: np.ndarray, hess_diag: np.ndarray, history: Iterable[np.ndarray]
) -> np.ndarray:
    """Multiply the gradient by an inverse Hessian estimated from past steps `s` and gradient changes `y`."""
    pairs = [(s, y) for s, y in history if s @ y > 0]
    alphas = []
    for s, y in reversed(pairs):
        alphas.append(s @ grad / (s @ y))
        grad = grad - alphas[-1] * y
    direction = (
        grad
        / hess_diag
        * next((s @ y / (y @ (y / hess_diag)) for s, y in reversed(pairs)), 1)
    )
    for (s, y), alpha in zip(pairs, reversed(alphas)):
        direction += s * (alpha - y @ direction / (s @ y))
    return direction


def _pad_thresholds(thresholds: np.ndarray) -> np.ndarray:
    return np.concatenate([[-np.inf], thresholds, [np.inf]])


def _threshold_violations(
    scores: np.ndarray, thresholds: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return how far each score is below its rank's lower threshold and above its upper threshold."""
    return (
        _pad_thresholds(thresholds)[ranks] - scores,
        scores - _pad_thresholds(thresholds)[ranks + 1],
    )


def _hessian_term(grad_term: np.ndarray, row_weights: np.ndarray) -> np.ndarray:
    return grad_term * (1 - grad_term / row_weights)


def _sum_by_threshold_shift(
    ranks: np.ndarray, lower_terms: np.ndarray, upper_terms: np.ndarray
) -> np.ndarray:
    """Sum the per-row terms by threshold, then accumulate, since shifting a threshold also shifts all higher ones."""
    return np.cumsum(
        (np.bincount(ranks, lower_terms)[1:] + np.bincount(ranks, upper_terms)[:-1])[
            ::-1
        ]
    )[::-1]

"""Ridge logistic regression on a sparse matrix that fits in memory."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tickerlake.llm import arrays
from tickerlake.llm.training import sigmoid

MAX_STEPS = 50

_ENTRY = np.dtype([("column", "<i4"), ("value", "<f4")])


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format. Weight vectors have one element per column, then the intercept."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int
    width: int

    @classmethod
    def unpack(cls, packed: arrays.ArrowColumn, width: int) -> "SparseRows":
        entries, offsets = arrays.from_binary(packed, _ENTRY)
        return cls(
            arrays.offsets_to_row_indices(offsets),
            entries["column"].astype(np.int64),
            entries["value"],
            len(packed),
            width,
        )

    def pack(self) -> pa.Array:
        """Serialise each row as one binary value. Entries must be sorted by row."""
        entries = np.rec.fromarrays([self.columns, self.values], dtype=_ENTRY)
        return arrays.to_binary(
            entries, np.searchsorted(self.rows, np.arange(self.height + 1))
        )

    def only(self, column_mask: np.ndarray) -> "SparseRows":
        """Return a copy with zeros in the columns where ``column_mask`` is false."""
        mask = column_mask[self.columns]
        return self._replace(
            rows=self.rows[mask], columns=self.columns[mask], values=self.values[mask]
        )

    def with_column(self, values: np.ndarray) -> "SparseRows":
        rows = np.append(self.rows, np.arange(self.height))
        columns = np.append(self.columns, np.full(self.height, self.width))
        return SparseRows(
            rows, columns, np.append(self.values, values), self.height, self.width + 1
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return (
            np.bincount(self.rows, self.values * weights[self.columns], self.height)
            + weights[-1]
        )

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        return np.append(
            np.bincount(self.columns, self.values * errors[self.rows], self.width),
            errors.sum(),
        )


def fit_logistic(
    features: SparseRows, targets: np.ndarray, sample_weight: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimise the log loss, weighted by ``sample_weight``, plus ``penalty / 2`` times the squared model weights.

    Uses Newton's method: each step is solved by conjugate gradients and halved while it would increase the loss.
    """

    def loss(weights: np.ndarray) -> float:
        logits = features.scores(weights)
        return (
            sample_weight @ (np.logaddexp(0, logits) - targets * logits)
            + penalty / 2 * weights @ weights
        )

    def hessian_vector_product(vector: np.ndarray) -> np.ndarray:
        return features.gradient(curvature * features.scores(vector)) + penalty * vector

    weights = np.zeros(features.width + 1)
    for _ in range(MAX_STEPS):
        predicted = sigmoid(features.scores(weights))
        current_loss = loss(weights)
        curvature = sample_weight * predicted * (1 - predicted)
        gradient = (
            features.gradient(sample_weight * (predicted - targets)) + penalty * weights
        )
        step = _solve_conjugate_gradient(hessian_vector_product, gradient)
        if step @ gradient < 1e-4:
            break
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(MAX_STEPS):
        residual_norm_sq = residual @ residual
        if residual_norm_sq <= 1e-3 * (rhs @ rhs):
            break
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return solution

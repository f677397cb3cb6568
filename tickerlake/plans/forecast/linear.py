"""Linear models that forecast the change from the last close.

A linear model's squared error depends on the samples only through their *moments*: the Gram matrix of the
inputs and label. Spark aggregates this matrix in one pass, and its size depends on the model rather than the
sample count. Fitting, tuning and every training epoch are computed exactly from it, without rescanning the data.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tickerlake.plans.forecast.datasets import BLOCK_ROWS, BLOCKS, WINDOW
from tickerlake.plans.forecast.packed import SymbolSeries, sum_over_partitions
from tickerlake.plans.forecast.training import Epoch
from tickerlake.plans.research.features import MODEL_FEATURES

# The largest penalty shrinks the forecast almost to the last close, which suits a series with no signal.
RIDGE_PENALTIES = (1e-1, 1e1, 1e3, 1e5)


def _summarise_blocks(windows: np.ndarray) -> np.ndarray:
    block_rows = np.moveaxis(
        windows.reshape(len(windows), BLOCKS, BLOCK_ROWS, len(MODEL_FEATURES)), 2, 0
    ).copy()
    return np.concatenate(
        [block_rows.mean(axis=0), block_rows.max(axis=0), block_rows[-1]], axis=1
    )


# Window transform for each design: all 50 rows, or the mean, max and last value of each 10-row block.
FEATURE_TRANSFORMS = {"sequence": np.asarray, "block": _summarise_blocks}


def _build_design_matrix(design: str, windows: np.ndarray) -> np.ndarray:
    features = FEATURE_TRANSFORMS[design](windows)
    sample_count, row_count, feature_count = features.shape
    return np.column_stack(
        [
            features.reshape(sample_count, row_count * feature_count),
            np.ones(sample_count),
        ]
    )


@dataclass(frozen=True)
class LinearModel:
    """A forecaster that adds a weighted sum of its inputs to the last close."""

    design: str
    weights: np.ndarray

    def __call__(self, series: SymbolSeries, windows: np.ndarray) -> np.ndarray:
        return (
            windows[:, -1, 0]
            + _build_design_matrix(self.design, windows) @ self.weights
        )


@dataclass(frozen=True)
class Moments:
    """Gram matrices of ``(inputs, 1, label - last close)`` for the training and validation sets."""

    design: str
    train: np.ndarray
    validation: np.ndarray

    @property
    def train_count(self) -> int:
        return round(self.train[-2, -2])

    @property
    def validation_count(self) -> int:
        return round(self.validation[-2, -2])


def _compute_gram_matrices(
    design: str, all_series: Iterable[SymbolSeries]
) -> np.ndarray:
    size = (
        _build_design_matrix(design, np.zeros((0, WINDOW, len(MODEL_FEATURES)))).shape[
            1
        ]
        + 1
    )
    gram_matrices = np.zeros((2, size, size))
    for series in all_series:
        for gram_matrix, split in zip(
            gram_matrices, ("train", "validation"), strict=True
        ):
            windows, labels = series.samples(split)
            augmented_matrix = np.column_stack(
                [_build_design_matrix(design, windows), labels - windows[:, -1, 0]]
            )
            gram_matrix += augmented_matrix.T @ augmented_matrix
    return gram_matrices


def compute_pooled_moments(packed_df: DataFrame, design: str) -> Moments:
    """Aggregate moments across all symbols, excluding test samples."""
    return Moments(
        design,
        *sum_over_partitions(
            packed_df, lambda all_series: _compute_gram_matrices(design, all_series)
        )
    )


def mean_squared_error(gram_matrix: np.ndarray, weights: np.ndarray) -> float:
    """Compute the MSE of ``weights`` over the samples summarised by ``gram_matrix``."""
    augmented_weights = np.append(weights, -1)
    return max(float(augmented_weights @ gram_matrix @ augmented_weights), 0.0) / max(
        round(gram_matrix[-2, -2]), 1
    )


def fit_ridge(moments: Moments) -> LinearModel:
    """Select the ridge penalty by validation loss, then refit on the combined training and validation sets."""

    def solve(gram_matrix: np.ndarray, penalty: float) -> np.ndarray:
        return np.linalg.solve(
            gram_matrix[:-1, :-1] + penalty * np.eye(len(gram_matrix) - 1),
            gram_matrix[:-1, -1],
        )

    best_penalty = min(
        RIDGE_PENALTIES,
        key=lambda p: mean_squared_error(moments.validation, solve(moments.train, p)),
    )
    return LinearModel(
        moments.design, solve(moments.train + moments.validation, best_penalty)
    )


def own_model(series: SymbolSeries, windows: np.ndarray) -> np.ndarray:
    """Fit a ridge model to a single symbol and score ``windows`` in the same task."""
    return fit_ridge(Moments("block", *_compute_gram_matrices("block", [series])))(
        series, windows
    )


def iter_conjugate_gradient_epochs(moments: Moments) -> Iterator[Epoch]:
    """Yield epochs indefinitely, each taking one conjugate-gradient step on the full training set's squared error."""
    hessian = moments.train[:-1, :-1]
    residual = moments.train[:-1, -1]
    weights, direction = np.zeros_like(residual), residual
    tolerance = 1e-20 * (residual @ residual)
    while True:
        residual_norm_sq = residual @ residual
        if residual_norm_sq > tolerance:
            hessian_product = hessian @ direction
            step_size = residual_norm_sq / (direction @ hessian_product)
            weights, residual = (
                weights + step_size * direction,
                residual - step_size * hessian_product,
            )
            direction = residual + (residual @ residual) / residual_norm_sq * direction
        losses = (
            mean_squared_error(gram_matrix, weights)
            for gram_matrix in (moments.train, moments.validation)
        )
        yield Epoch(LinearModel(moments.design, weights), *losses)

"""Linear regression using Huber loss with a fixed threshold.

MLlib's Huber regression estimates a scale along with the weights, which is a different objective, and it
takes many passes. With few features, damped Newton steps converge in a few iterations.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from roompulse.sources.folders import saved

# Multipliers for the outliers' Hessian term, giving one candidate step each per iteration. A factor of 1 gives an
# iteratively reweighted least squares step, which never increases the loss; near 0 gives a fast-converging Newton step.
_DAMPING_FACTORS = (1.0, 0.3, 0.03, 1e-3, 1e-6)


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model, with weights keyed by feature name and training metrics."""

    features: Mapping[str, Column]
    weights: Mapping[str, float]
    n_rows: int
    mean_loss: float | None

    def prediction(self) -> Column:
        """Return the prediction as a column expression over the input columns used in training."""
        return sum(
            feature * self.weights[name] for name, feature in self.features.items()
        )


def fit_huber(
    df: DataFrame,
    target: Column,
    features: Mapping[str, Column],
    threshold: float = 1.0,
    start: Mapping[str, float] | None = None,
    ridge: float = 0.0,
    tolerance: float = 1e-3,
) -> LinearModel:
    """Fit a linear model with Huber loss, which is quadratic for residuals up to ``threshold`` and linear beyond it.

    The target and features must not be null; an ``intercept`` is added. ``ridge`` regularises the weights towards
    ``start``, which is returned if the input is empty. Iteration stops when no step improves the loss by more
    than the relative ``tolerance``. Tasks return only partial sums, a few per pair of features.
    """
    features = {"intercept": lit(1.0), **features}
    columns = [
        column.cast("double").alias(f"c{i}")
        for i, column in enumerate([target, *features.values()])
    ]
    blocks_df = saved(df.select(columns).mapInArrow(_pack_dense_blocks, "block binary"))
    initial_weights = np.array([(start or {}).get(name, 0.0) for name in features])
    n_features = len(features)

    best_weights = initial_weights
    best_loss = np.inf
    candidates = [initial_weights]
    while True:
        sums = _sum_over_blocks(blocks_df, candidates, threshold)
        if sums is None:
            return LinearModel(
                features, dict(zip(features, initial_weights.tolist())), 0, None
            )
        losses = sums[:, 1] + ridge / 2 * ((candidates - initial_weights) ** 2).sum(
            axis=1
        )
        best_idx = int(np.nanargmin(losses))
        has_improved = losses[best_idx] < best_loss * (1 - tolerance)
        if losses[best_idx] < best_loss:
            best_weights, best_loss, (n_rows, loss) = (
                candidates[best_idx],
                losses[best_idx],
                sums[best_idx, :2],
            )
        if not has_improved:
            return LinearModel(
                features,
                dict(zip(features, best_weights.tolist())),
                int(n_rows),
                float(loss / n_rows),
            )
        neg_gradient = sums[best_idx, 2 : 2 + n_features] - ridge * (
            best_weights - initial_weights
        )
        inlier_hessian, outlier_hessian = sums[best_idx, 2 + n_features :].reshape(
            2, n_features, n_features
        )
        hessians = np.array(
            [
                inlier_hessian + damping * outlier_hessian + ridge * np.eye(n_features)
                for damping in _DAMPING_FACTORS
            ]
        )
        candidates = list(best_weights + solve_scaled(hessians, neg_gradient))


def solve_scaled(matrices: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Solve a batch of symmetric linear systems, handling poorly scaled or collinear features."""
    scale = np.sqrt(np.diagonal(matrices, axis1=1, axis2=2))
    scale = np.where(scale > 0, scale, 1.0)
    inverses = np.linalg.pinv(
        matrices / scale[:, :, None] / scale[:, None, :], hermitian=True
    )
    return np.einsum("nij,nj->ni", inverses, vectors / scale) / scale


def _pack_dense_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialise each batch as one dense matrix so later passes avoid per-row work outside NumPy."""
    for batch in batches:
        matrix = np.stack([column.to_numpy() for column in batch.columns])
        yield pa.record_batch({"block": [matrix.tobytes()]})


def _sum_over_blocks(
    blocks_df: DataFrame, candidates: Sequence[np.ndarray], threshold: float
) -> np.ndarray | None:
    """Aggregate ``_loss_sums`` over all blocks into one row per candidate, or return None if there are no blocks."""
    partial_sums_df = blocks_df.mapInArrow(
        partial(_evaluate_candidates, candidates, threshold),
        "position bigint, value double",
    )
    totals = partial_sums_df.groupBy("position").sum("value").collect()
    return (
        np.array([value for _, value in sorted(totals)]).reshape(len(candidates), -1)
        if totals
        else None
    )


def _evaluate_candidates(
    candidates: Sequence[np.ndarray],
    threshold: float,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total = 0.0
        for block in batch["block"]:
            matrix = np.frombuffer(block.as_py()).reshape(len(candidates[0]) + 1, -1)
            total += np.concatenate(
                [
                    _loss_sums(matrix[1:], matrix[0], weights, threshold)
                    for weights in candidates
                ]
            )
        yield pa.record_batch({"position": np.arange(len(total)), "value": total})


def _loss_sums(
    features: np.ndarray, target: np.ndarray, weights: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the row count, loss, negative gradient, and inlier and outlier Hessian terms as a flat array."""
    residuals = target - weights @ features
    clipped = np.clip(residuals, -threshold, threshold)
    is_outlier = clipped != residuals
    inliers = features[:, ~is_outlier]
    outliers = features[:, is_outlier]
    hessians = [
        inliers @ inliers.T,
        (outliers * (clipped[is_outlier] / residuals[is_outlier])) @ outliers.T,
    ]
    return np.concatenate(
        [
            [len(residuals), clipped @ (residuals - clipped / 2)],
            features @ clipped,
            np.ravel(hessians),
        ]
    )

"""Ordinal regression with a cumulative logit link (McCullagh, 1980) on sparse features."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from segmentry.llm.common.arrays import (
    counts_to_bounds,
    concat_ranges,
    bounds_to_row_indices,
)

# Many features reach this z-score by chance alone, so features at or below it get the minimum scale.
_CHANCE_DEVIATIONS, _LEAST_SCALE = 3, 0.03
_MOST_SWEEPS, _SETTLED = 20, 1e-3
_ENTRIES_PER_CHUNK = 2**14
# A model is considered predictive if it makes held-out ratings 20 times as likely as the grade priors do.
_FOLDS = 4
_FIRST_TRIAL_ROWS = 200
_CONVINCING_GAIN = math.log(20)


@dataclass(frozen=True)
class OrdinalModel:
    """``P(grade > grades[k]) = sigmoid(weights . x - thresholds[k])``, with one set of weights for all grades.

    ``grades`` and ``thresholds`` are in ascending order. ``weights`` correspond to the feature ids in ``features``; all
    other weights are 0. ``shares`` is the fraction of training ratings at or above each grade.
    """

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    shares: np.ndarray

    def tails(
        self, bounds: np.ndarray, features: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Return ``P(grade >= g)`` for each row and each grade ``g``. This is always 1 for the lowest grade."""
        weights = np.zeros(
            max(features.max(initial=0), self.features.max(initial=0)) + 1
        )
        weights[self.features] = self.weights
        scores = np.bincount(
            bounds_to_row_indices(bounds), weights[features] * values, len(bounds) - 1
        )
        return _sigmoid(scores[:, None] - np.concatenate([[-np.inf], self.thresholds]))


class _FeatureBlock(NamedTuple):
    """A subset of the features as a sparse COO matrix. Products are computed in chunks to save memory."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def scores(self, weights: np.ndarray, row_count: int) -> np.ndarray:
        """Return the product of the matrix and the weight vector."""
        sums = np.zeros(row_count)
        for start in range(0, len(self.rows), _ENTRIES_PER_CHUNK):
            rows, columns, values = (
                array[start : start + _ENTRIES_PER_CHUNK] for array in self
            )
            np.add.at(sums, rows, weights.take(columns) * values)
        return sums

    def totals(self, row_weights: np.ndarray, column_count: int) -> np.ndarray:
        """Return the weighted sum of each column."""
        return _FeatureBlock(self.columns, self.rows, self.values).scores(
            row_weights, column_count
        )

    def squared(self) -> _FeatureBlock:
        """Return the element-wise square of the matrix."""
        return self._replace(values=np.square(self.values))


def fit_ordinal(
    bounds: np.ndarray,
    features: np.ndarray,
    values: np.ndarray,
    ratings: np.ndarray,
    penalty: float,
) -> OrdinalModel:
    """Fit by maximum likelihood with a ridge ``penalty`` on each weight divided by its scale. Needs at least one row.

    Most words are uninformative, and with few ratings their noise would overwhelm the signal. Each feature's scale
    therefore grows with its univariate association with the grade. No feature is dropped. The few strong features need
    many iterations and the many weak ones need few, so the two blocks are fitted alternately (block coordinate descent)
    until the scores converge.
    """
    grades, levels, counts = np.unique(ratings, return_inverse=True, return_counts=True)
    rows = bounds_to_row_indices(bounds).astype(np.int32)
    scales = feature_scales(rows, features, values, levels)
    is_used = np.bincount(features) > 0
    is_strong = scales > _LEAST_SCALE
    block_masks = [is_strong, is_used & ~is_strong]

    def build_block(mask: np.ndarray) -> _FeatureBlock:
        in_block = mask[features]
        columns = np.cumsum(mask, dtype=np.int32) - 1
        return _FeatureBlock(
            rows[in_block],
            columns[features[in_block]],
            values[in_block] * scales.astype(values.dtype)[features[in_block]],
        )

    blocks = list(map(build_block, block_masks))
    block_weights = [np.zeros(mask.sum()) for mask in block_masks]
    raw_thresholds = np.zeros(len(grades) - 1)
    scores = np.zeros((2, len(levels)))
    for _ in range(_MOST_SWEEPS):
        previous_scores = scores[1].copy()
        for i, block in enumerate(blocks):
            raw_thresholds, block_weights[i] = _fit_block(
                block, scores[1 - i], levels, raw_thresholds, block_weights[i], penalty
            )
            scores[i] = block.scores(block_weights[i], len(levels))
        if np.std(scores[1] - previous_scores) < _SETTLED:
            break

    weights = np.zeros(len(scales))
    weights[block_masks[0]], weights[block_masks[1]] = block_weights
    shares = counts[::-1].cumsum()[::-1] / len(levels)
    used_ids = np.flatnonzero(is_used)
    return OrdinalModel(
        grades.astype(float),
        _decode_thresholds(raw_thresholds),
        used_ids,
        (weights * scales)[used_ids],
        shares,
    )


def is_learnable(
    bounds: np.ndarray,
    features: np.ndarray,
    values: np.ndarray,
    ratings: np.ndarray,
    penalty: float,
) -> bool:
    """Check by cross-validation whether the features predict the ratings, growing the sample only until they do."""

    def select_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        counts = np.diff(bounds)[rows]
        entries = concat_ranges(bounds[rows], counts)
        return counts_to_bounds(counts), features[entries], values[entries]

    def log_likelihood_gain(train_rows: np.ndarray, test_rows: np.ndarray) -> float:
        model = fit_ordinal(*select_rows(train_rows), ratings[train_rows], penalty)
        likelihood_ratios = -np.diff(
            model.tails(*select_rows(test_rows)), append=0
        ) / -np.diff(model.shares, append=0)
        # Mix in 10% of the prior so that a single confident misprediction cannot dominate the sum.
        return np.log(
            0.9 * likelihood_ratios[ratings[test_rows, None] == model.grades] + 0.1
        ).sum()

    order, sample_size = np.random.default_rng(0).permutation(len(ratings)), 0
    while _FOLDS <= len(order) and sample_size < len(order):
        sample_size = max(4 * sample_size, _FIRST_TRIAL_ROWS)
        folds = np.array_split(order[:sample_size], _FOLDS)
        if (
            sum(
                log_likelihood_gain(np.setdiff1d(order[:sample_size], fold), fold)
                for fold in folds
            )
            >= _CONVINCING_GAIN
        ):
            return True
    return False


def _decode_thresholds(raw_thresholds: np.ndarray) -> np.ndarray:
    """Recover the thresholds from the first threshold and the log gaps, a parameterisation that keeps them ordered."""
    return np.cumsum(np.concatenate([raw_thresholds[:1], np.exp(raw_thresholds[1:])]))


def _fit_block(
    block: _FeatureBlock,
    other_scores: np.ndarray,
    levels: np.ndarray,
    raw_thresholds: np.ndarray,
    weights: np.ndarray,
    penalty: float,
) -> list[np.ndarray]:
    """Optimise the raw thresholds and one block's weights from the given values, holding the other block fixed."""
    # Diagonal preconditioning (scaling each parameter by its curvature) saves most of the iterations.
    margins = (other_scores + block.scores(weights, len(levels)))[
        :, None
    ] - _decode_thresholds(raw_thresholds)
    n_thresholds = len(raw_thresholds)
    curvatures = (_sigmoid(margins) * _sigmoid(-margins)).sum(axis=1)
    weight_curvatures = block.squared().totals(curvatures, len(weights))
    preconditioner = 1 / np.sqrt(
        penalty
        + np.concatenate([np.full(n_thresholds, curvatures.sum()), weight_curvatures])
    )

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        raw_thresholds, weights = np.split(parameters * preconditioner, [n_thresholds])
        edges = np.concatenate(
            [[-np.inf], _decode_thresholds(raw_thresholds), [np.inf]]
        )
        scores = other_scores + block.scores(weights, len(levels))
        p_at_least = _sigmoid(scores - edges[levels])
        p_above = _sigmoid(scores - edges[levels + 1])
        likelihood = np.maximum(p_at_least - p_above, 1e-300)
        lower = p_at_least * (1 - p_at_least) / likelihood
        upper = p_above * (1 - p_above) / likelihood
        threshold_grad = (
            np.bincount(levels, lower)[1:] - np.bincount(levels, upper)[:-1]
        )
        raw_threshold_grad = np.cumsum(threshold_grad[::-1])[::-1]
        raw_threshold_grad[1:] *= np.exp(raw_thresholds[1:])
        weight_grad = block.totals(upper - lower, len(weights))
        loss = penalty / 2 * np.square(weights).sum() - np.log(likelihood).sum()
        return (
            loss,
            np.concatenate([raw_threshold_grad, weight_grad + penalty * weights])
            * preconditioner,
        )

    return np.split(
        _minimize_lbfgs(
            loss_and_gradient,
            np.concatenate([raw_thresholds, weights]) / preconditioner,
        )
        * preconditioner,
        [n_thresholds],
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def feature_scales(
    rows: np.ndarray, features: np.ndarray, values: np.ndarray, levels: np.ndarray
) -> np.ndarray:
    """Return each feature's scale: the minimum scale plus the amount by which its z-score exceeds the chance level.

    The z-score measures the feature's strongest association with a binary split of the grades at any threshold. All
    splits use the standard error of the most balanced one, since a rare grade's own error would admit false positives.
    """
    matrix = _FeatureBlock(rows, features, values)
    n_features = features.max(initial=-1) + 1
    sums, square_sums = (
        block.totals(np.ones(len(levels)), n_features)
        for block in (matrix, matrix.squared())
    )
    splits = [levels > level for level in range(max(levels.max(), 1))]
    covariance = np.max(
        [np.abs(matrix.totals(split - split.mean(), n_features)) for split in splits],
        axis=0,
    )
    std_error = np.sqrt(
        np.maximum(square_sums - sums**2 / len(levels), 0)
        * max(split.var() for split in splits)
    )
    return _LEAST_SCALE + np.maximum(
        covariance / np.maximum(std_error, 1e-9) - _CHANCE_DEVIATIONS, 0
    )


def _minimize_lbfgs(
    objective: Callable, point: np.ndarray, max_iter: int = 100, history_size: int = 10
) -> np.ndarray:
    """Minimise ``objective`` using limited-memory BFGS with a backtracking line search (Nocedal, 1980)."""
    (loss, gradient), history = objective(point), []
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            direction = (
                direction
                * (history[-1][0] @ history[-1][1])
                / (history[-1][1] @ history[-1][1])
            )
        else:
            direction = direction / max(np.linalg.norm(gradient), 1)
        for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
            direction = direction + step * (
                alpha - grad_diff @ direction / (step @ grad_diff)
            )

        for step_size in 0.5 ** np.arange(30):
            new_loss, new_gradient = objective(point + step_size * direction)
            if new_loss <= loss + 1e-4 * step_size * (gradient @ direction):
                break
        if not loss - new_loss > 1e-9 * max(loss, 1):
            break
        if direction @ (new_gradient - gradient) > 0:
            history = [*history, (step_size * direction, new_gradient - gradient)][
                -history_size:
            ]
        point = point + step_size * direction
        loss = new_loss
        gradient = new_gradient
    return point

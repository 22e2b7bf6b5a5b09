"""A second-order factorization machine (Rendle, 2010) on binary features."""

from dataclasses import dataclass

import numpy as np

_STEPS = 1200
_ROWS_PER_STEP = 256
_LEARNING_RATE = 0.1
_FACTOR_LEARNING_RATE = 0.02
_DROPOUT = 0.2


@dataclass(frozen=True)
class FactorizationMachine:
    """Binary classifier whose logit sums `bias`, active feature `weights` and pairwise dot products of their `factors`."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return P(label = 1) for each binary feature vector. Pairwise interactions are computed in linear time."""
        interactions = (
            np.square(features @ self.factors).sum(axis=1)
            - features @ np.square(self.factors).sum(axis=1)
        ) / 2
        log_odds = (self.bias + features @ self.weights + interactions).astype(
            np.float64
        )
        return (1 + np.tanh(log_odds / 2)) / 2

    @classmethod
    def fit(
        cls,
        packed_features: np.ndarray,
        labels: np.ndarray,
        l1_penalties: np.ndarray,
        l2_penalties: np.ndarray,
        rank: int,
    ) -> "FactorizationMachine":
        """Minimize the summed log loss with Adam, on features packed with `numpy.packbits`.

        Regularization is per feature: `l1_penalties` applies to the weights, leaving most at zero,
        and `l2_penalties` scales half the squared norm of the factors. Dropout lets a feature learn a
        weight even if it always co-occurs with a stronger one. Training is deterministic.
        """
        n_rows = len(labels)
        n_features = len(l1_penalties)
        rng = np.random.default_rng(0)
        prior_log_odds = np.log((labels.sum() + 0.5) / (n_rows - labels.sum() + 4.5))
        initial_factors = rng.normal(0, 0.01, (n_features, rank)).astype(np.float32)
        model = cls(
            np.array([prior_log_odds], np.float32),
            np.zeros(n_features, np.float32),
            initial_factors,
        )
        if n_features == 0:
            return model

        bias_optimizer, weight_optimizer, factor_optimizer = (
            _AdamOptimizer(params)
            for params in (model.bias, model.weights, model.factors)
        )
        for step in range(_STEPS):
            batch_indices = rng.choice(
                n_rows, min(n_rows, _ROWS_PER_STEP), replace=False
            )
            batch = np.unpackbits(
                packed_features[batch_indices], axis=1, count=n_features
            ).astype(np.float32)
            batch *= rng.random(batch.shape, np.float32) >= _DROPOUT
            errors = (
                (model.probabilities(batch) - labels[batch_indices])
                / len(batch_indices)
            ).astype(np.float32)
            weight_gradient = errors @ batch
            factor_gradient = batch.T @ (errors[:, None] * (batch @ model.factors))
            factor_gradient += (l2_penalties / n_rows - weight_gradient)[
                :, None
            ] * model.factors

            lr_decay = min(1.0, 2 * (1 - step / _STEPS))
            bias_optimizer.descend(errors.sum(keepdims=True), lr_decay * _LEARNING_RATE)
            factor_optimizer.descend(factor_gradient, lr_decay * _FACTOR_LEARNING_RATE)
            shrinkage = (
                weight_optimizer.descend(weight_gradient, lr_decay * _LEARNING_RATE)
                * l1_penalties
                / n_rows
            )
            model.weights[:] -= np.clip(model.weights, -shrinkage, shrinkage)
        return model


class _AdamOptimizer:
    """Adam optimizer (Kingma and Ba, 2015) that updates a parameter array in place."""

    def __init__(self, params: np.ndarray):
        self._values = params
        self._mean = np.zeros_like(params)
        self._square = np.zeros_like(params)
        self._steps = 0

    def descend(self, gradient: np.ndarray, learning_rate: float) -> np.ndarray:
        """Apply one update and return the per-parameter step sizes."""
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.001 * (np.square(gradient) - self._square)
        step_sizes = learning_rate / (
            np.sqrt(self._square / (1 - 0.999**self._steps)) + 1e-4
        )
        self._values -= step_sizes * self._mean / (1 - 0.9**self._steps)
        return step_sizes

"""A second-order factorization machine on binary features (Rendle, 2010)."""

from typing import NamedTuple

import numpy as np

_BATCH_ROWS = 512
_COUNT_CHUNK_SIZE = 2**21
_WEIGHT_RATE, _FACTOR_RATE = 0.25, 0.25
_LENGTH_PENALTY, _SQUARE_PENALTY = 6.0, 0.3


class FactorizationMachine(NamedTuple):
    """Models log odds as the sum of a bias, feature weights and pairwise factor dot products."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def evaluate(
        self, rows: np.ndarray, features: np.ndarray, n_rows: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's probability and factor sums. Row ``rows[i]`` has ``features[i]``."""
        # Pairwise interaction term: (square of the sum - sum of squares) / 2.
        linear_terms = self.weights - (self.factors**2).sum(axis=0) / 2
        factor_sums = np.zeros((len(self.factors), n_rows))
        for factor_sum, factor in zip(factor_sums, self.factors):
            factor_sum += np.bincount(rows, factor[features], n_rows)
        logits = (
            self.bias
            + np.bincount(rows, linear_terms[features], n_rows)
            + (factor_sums**2).sum(axis=0) / 2
        )
        return np.exp(-np.logaddexp(0, -logits)), factor_sums


def regularisation_scale(n_rows: int) -> float:
    """Return the penalty multiplier, which grows with ``sqrt(n_rows)`` to offset sampling noise."""
    return max(1.0, n_rows / 1000) ** 0.5


def fit(
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    penalties: np.ndarray,
    has_factors: np.ndarray,
    rank: int,
    steps: int,
) -> FactorizationMachine:
    """Minimise log loss by proximal AdaGrad. Row ``i`` has ``features[offsets[i]:offsets[i + 1]]``.

    ``penalties`` holds per-feature L1 penalties, which keep most weights at zero; weights with
    lower penalties move first. Only features in the ``has_factors`` mask get latent factors. A
    group lasso penalty on their norm zeroes the factors of features with only spurious
    interactions. It is warmed up gradually so that real interactions can be learned first.
    """
    rng = np.random.default_rng(0)
    n_features = len(penalties)
    batch_size = min(len(labels), _BATCH_ROWS)
    batch_fraction = batch_size / len(labels)
    max_norm_penalty = (
        batch_fraction * _LENGTH_PENALTY * regularisation_scale(len(labels))
    )
    chunks = np.array_split(features, len(features) // _COUNT_CHUNK_SIZE + 1)
    feature_counts = sum(np.bincount(chunk, minlength=n_features) for chunk in chunks)
    l2_penalties = batch_fraction * _SQUARE_PENALTY * np.sqrt(feature_counts)
    bias = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    weights = np.zeros(n_features)
    factors = rng.normal(0, 0.02, (rank, n_features)) * has_factors
    factor_ids = np.flatnonzero(has_factors)
    factor_slots = np.cumsum(has_factors) - 1
    bias_grad_sq_sum = 1.0
    weight_grad_sq_sum = np.full(n_features, 0.01)
    factor_grad_sq_sum = np.full(len(factor_ids), 0.01)
    factor_grads = np.zeros((rank, len(factor_ids)))
    l1_penalties = batch_fraction * penalties
    nonzero = has_factors.copy()
    active_slots = np.zeros(n_features, np.intp)
    for step in range(steps):
        batch_indices = rng.choice(len(labels), batch_size, replace=False)
        rows = np.repeat(
            np.arange(batch_size), offsets[batch_indices + 1] - offsets[batch_indices]
        )
        cols = np.concatenate(
            [features[offsets[i] : offsets[i + 1]] for i in batch_indices],
            dtype=np.intp,
        )
        active_ids = np.flatnonzero(nonzero)
        selected = np.flatnonzero(nonzero[cols])
        active_slots[active_ids] = np.arange(len(active_ids))
        model = FactorizationMachine(bias, weights[active_ids], factors[:, active_ids])
        probabilities, factor_sums = model.evaluate(
            rows[selected], active_slots[cols[selected]], batch_size
        )
        errors = probabilities - labels[batch_indices]
        weight_grads = np.bincount(cols, errors[rows], n_features)
        selected = np.flatnonzero(has_factors[cols])
        rows = rows[selected]
        cols = factor_slots[cols[selected]]
        active_ids = active_ids[has_factors[active_ids]]
        for gradient, factor_sum in zip(factor_grads, factor_sums):
            gradient[:] = np.bincount(
                cols, (errors * factor_sum)[rows], len(factor_ids)
            )
        factor_grads[:, factor_slots[active_ids]] -= (
            factors[:, active_ids] * weight_grads[active_ids]
        )

        bias_grad_sq_sum += errors.sum() ** 2
        bias -= errors.sum() / np.sqrt(bias_grad_sq_sum)
        weight_grad_sq_sum += weight_grads**2
        # A zero stays zero unless its gradient exceeds its penalty, so most updates can be skipped.
        weight_update_ids = np.flatnonzero(
            nonzero | (np.abs(weight_grads) > l1_penalties)
        )
        rate = (
            _WEIGHT_RATE
            / np.maximum(penalties[weight_update_ids], 0.1)
            / np.sqrt(weight_grad_sq_sum[weight_update_ids])
        )
        updated = weights[weight_update_ids] - rate * weight_grads[weight_update_ids]
        weights[weight_update_ids] = np.sign(updated) * np.maximum(
            np.abs(updated) - rate * l1_penalties[weight_update_ids], 0
        )
        grad_sq_norms = np.einsum("ij,ij->j", factor_grads, factor_grads)
        norm_penalty = max_norm_penalty * min(1, 4 * step / steps)
        factor_grad_sq_sum += grad_sq_norms
        update_slots = np.flatnonzero(
            nonzero[factor_ids] | (grad_sq_norms > norm_penalty**2)
        )
        factor_update_ids = factor_ids[update_slots]
        rate = _FACTOR_RATE / np.sqrt(factor_grad_sq_sum[update_slots])
        updated = (
            factors[:, factor_update_ids] - rate * factor_grads[:, update_slots]
        ) / (1 + rate * l2_penalties[factor_update_ids])
        updated *= np.maximum(
            1 - rate * norm_penalty / (np.linalg.norm(updated, axis=0) + 1e-12), 0
        )
        factors[:, factor_update_ids] = updated
        nonzero[weight_update_ids] = weights[weight_update_ids] != 0
        nonzero[factor_update_ids] |= updated.any(axis=0)
    return FactorizationMachine(float(bias), weights, factors)

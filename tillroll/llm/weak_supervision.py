"""Train a classifier from noisy labeler votes using expectation-maximisation (EM).

Follows Raykar et al., "Learning from Crowds" (2010): a candidate's context determines its prior
probability of being positive, and each labeler has its own class-conditional vote rates.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, from_json, greatest, least, lit, when

# The prior's pseudo-count: a constant plus a fraction of the candidates, to scale with the corpus.
_ASSUMED_COUNT, _ASSUMED_SHARE = 10, 0.002
_PRIOR_PROBABILITY = 0.35
_CONTEXT_SMOOTHING = 5
# Cap on the log odds that votes contribute to a candidate with no positive vote. Without it, a
# large group of candidates on which all labelers abstain could be learned as the positive class.
_UNSUPPORTED_LOG_ODDS = -1.0


@dataclass(frozen=True)
class SpanClassifier:
    """Priors ``chances[pattern, context]`` and vote ``rates[pattern, labeler, label, vote + 1]``."""

    labelers: Sequence[str]
    chances: np.ndarray
    rates: np.ndarray

    def score(self) -> Column:
        """Return a candidate's posterior probability given ``pattern``, ``context`` and votes."""
        pattern = col("pattern")
        weights = _vote_weights(self.rates).swapaxes(0, 1)
        vote_score = sum(
            _table(w)[pattern][col(name) + 1] for name, w in zip(self.labelers, weights)
        )
        evidence = least(
            vote_score, when(greatest(*self.labelers) < 1, _UNSUPPORTED_LOG_ODDS)
        )
        log_odds = _table(_log_odds(self.chances))[pattern][col("context")] + evidence
        return 1 / (1 + exp(-log_odds))


def fit(
    candidates: DataFrame,
    prior_rates: Mapping[str, Sequence[Sequence[float]]],
    patterns: int,
    contexts: int,
    iterations: int = 200,
) -> SpanClassifier:
    """Estimate per-pattern labeler reliability and use it to train the classifier.

    ``candidates`` has ``pattern``, ``context``, one vote column per labeler, and a ``certain`` flag
    for known positives. No rows are sampled out: Spark counts each combination of these
    low-cardinality columns, which bounds the table that EM runs on. Empty input keeps the priors.
    """
    labelers = list(prior_rates)
    priors = np.array(list(prior_rates.values()))
    combinations = candidates.groupBy(
        "pattern", "context", "certain", *labelers
    ).count()
    table = np.array(sorted(combinations.collect()), np.int64).reshape(
        -1, len(labelers) + 4
    )
    (pattern, context, known_positive), count = table[:, :3].T, table[:, -1]
    vote_index = pattern[:, None], np.arange(len(labelers)), table[:, 3:-1] + 1
    max_evidence = np.where(
        (table[:, 3:-1] > 0).any(axis=1), np.inf, _UNSUPPORTED_LOG_ODDS
    )
    totals = _scatter_add((patterns, contexts), (pattern, context), count)
    pseudo_count = _ASSUMED_COUNT + _ASSUMED_SHARE * totals.sum(axis=1, keepdims=True)

    context_probs = np.full((patterns, contexts), _PRIOR_PROBABILITY)
    rates = np.tile(priors, (patterns, 1, 1, 1))
    for _ in range(iterations):
        evidence = np.minimum(
            _vote_weights(rates)[vote_index].sum(axis=1), max_evidence
        )
        log_odds = _log_odds(context_probs)[pattern, context] + evidence
        positives = count * np.where(known_positive, 1.0, 1 / (1 + np.exp(-log_odds)))

        shape = patterns, len(labelers), 3
        vote_counts = [
            _scatter_add(shape, vote_index, weight[:, None])
            for weight in (count - positives, positives)
        ]
        # Subtract one from each count so a single candidate cannot reinforce its own labelers.
        rates = (
            np.maximum(np.stack(vote_counts, axis=2) - 1, 0)
            + pseudo_count[..., None, None] * priors
        )
        rates /= rates.sum(axis=3, keepdims=True)
        positive_totals = _scatter_add(
            (patterns, contexts), (pattern, context), positives
        )
        base_rate = (
            positive_totals.sum(axis=1, keepdims=True)
            + pseudo_count * _PRIOR_PROBABILITY
        )
        base_rate /= totals.sum(axis=1, keepdims=True) + pseudo_count
        context_probs = (positive_totals + _CONTEXT_SMOOTHING * base_rate) / (
            totals + _CONTEXT_SMOOTHING
        )
    return SpanClassifier(labelers, context_probs, rates)


def _scatter_add(
    shape: tuple[int, ...], indices: tuple, values: np.ndarray
) -> np.ndarray:
    sums = np.zeros(shape)
    np.add.at(sums, indices, values)
    return sums


def _log_odds(probs: np.ndarray) -> np.ndarray:
    return np.log(probs / (1 - probs))


def _vote_weights(rates: np.ndarray) -> np.ndarray:
    return np.log(rates[:, :, 1] / rates[:, :, 0])


def _table(values: np.ndarray) -> Column:
    return from_json(lit(json.dumps(values.round(4).tolist())), "array<array<double>>")

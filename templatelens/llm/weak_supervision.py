"""Train a classifier and estimate the reliability of noisy labelers, without ground truth.

This is expectation-maximisation as in Raykar et al., "Learning from crowds" (2010), with labelers
as in Dawid and Skene (1979). The classifier predicts an example's class prior from its features.
Each labeler has its own per-class rates of voting negative, abstaining and voting positive, so
abstentions are evidence too. The resulting posteriors serve as soft labels for re-estimating the
rates and the classifier.

Examples with the same votes and features are interchangeable, so Spark aggregates them into counts.
Fitting needs only that table, whose size is bounded regardless of the input size.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from templatelens.functions.sql import literal

# Strength of the prior on each labeler's rates, as a pseudo-count of examples per class.
PRIOR_EXAMPLES = 20

# Log-odds beyond this are treated as certain.
_MAX_LOG_ODDS = 60.0
# L2 penalties on a weight, per example that has its feature.
_RIDGE = 0.5
_CUE_RIDGE = 0.01
_TOLERANCE = 1e-6
_MAX_STEPS = 1000


class Labeler(NamedTuple):
    """A labeler's (negative, abstain, positive) vote rates on negative and on positive examples.

    A rate of 0 stays 0, so a vote that is impossible on positive examples acts as a veto.
    """

    if_negative: tuple[float, float, float]
    if_positive: tuple[float, float, float]


class VotePattern(NamedTuple):
    """``n`` examples sharing ``votes`` (1 positive, -1 negative, 0 abstain) and ``features``."""

    votes: Sequence[int]
    features: Sequence[str]
    n: int


@dataclass(frozen=True)
class Classifier:
    """A fitted model: ``rates`` by labeler, class and vote, and logistic feature ``weights``."""

    rates: np.ndarray
    weights: dict[str, float]

    @property
    def reliabilities(self) -> list[float]:
        """Each labeler's accuracy when it does not abstain, assuming balanced classes."""
        correct = self.rates[:, 0, 0] + self.rates[:, 1, 2]
        return list(
            correct / np.maximum(self.rates[:, :, ::2].sum(axis=(1, 2)), _TOLERANCE)
        )

    def probability(self, votes: Sequence[int], features: Sequence[str]) -> float:
        """Return the probability that an example is positive."""
        terms = (
            ratios[vote + 1]
            for ratios, vote in zip(_log_likelihood_ratios(self.rates), votes)
        )
        return _sigmoid(
            sum(terms) + sum(self.weights.get(feature, 0.0) for feature in features)
        )

    def probability_sql(self, votes: str, features: str) -> str:
        """Return :meth:`probability` as an SQL expression over two array columns."""
        terms = [
            f"array({', '.join(f'{ratio}D' for ratio in ratios)})[{votes}[{i}] + 1]"
            for i, ratios in enumerate(_log_likelihood_ratios(self.rates))
        ]
        if self.weights:
            entries = ", ".join(
                f"{literal(name)}, {w}D" for name, w in self.weights.items()
            )
            weight = f"coalesce(map({entries})[feature], 0D)"
            terms.append(
                f"aggregate({features}, 0D, (total, feature) -> total + {weight})"
            )
        return f"1 / (1 + exp(-({' + '.join(terms)})))"


def fit(
    patterns: Sequence[VotePattern],
    labelers: Sequence[Labeler],
    max_drift: float = 1e6,
    may_be_cue: Callable[[str], bool] = lambda feature: False,
) -> Classifier:
    """Run EM from the prior rates in ``labelers`` until the posteriors converge.

    With no examples, the prior rates are returned unchanged. Each rate stays within roughly a
    factor of ``max_drift`` of its prior. This prevents a degenerate fit when the corpus has only
    one class or the labelers never vote on the same example.

    All patterns must have the same number of features. Features selected by ``may_be_cue`` get
    non-negative weights, and each can be as influential as a labeler; all other features combined
    have about that much influence.
    """
    rates = prior_rates = np.array(labelers, float)
    if not patterns:
        return Classifier(rates, {})
    votes, features, counts = map(np.array, zip(*sorted(patterns)))
    names, feature_ids = np.unique(features, return_inverse=True)
    one_hot_votes = np.eye(3)[votes + 1].reshape(len(counts), -1)

    def sum_by_feature(values: np.ndarray) -> np.ndarray:
        return np.bincount(
            feature_ids.ravel(), np.repeat(counts * values, features.shape[1])
        )

    is_cue = np.array([may_be_cue(name) for name in names])
    penalty = np.where(is_cue, _CUE_RIDGE, _RIDGE) * sum_by_feature(1) + 1
    # An upper bound on the curvature, so that no step overshoots.
    curvature = sum_by_feature(features.shape[1] / 4) + penalty
    weights = np.zeros(len(names))
    prev_labels = np.inf
    for _ in range(_MAX_STEPS):
        prior_logits = weights[feature_ids].reshape(features.shape).sum(axis=1)
        labels = _sigmoid(
            prior_logits + one_hot_votes @ _log_likelihood_ratios(rates).ravel()
        )
        if np.abs(labels - prev_labels).max() < _TOLERANCE:
            break
        vote_counts = (np.stack([1 - labels, labels]) * counts @ one_hot_votes).reshape(
            2, -1, 3
        )
        smoothed = _normalize_counts(
            vote_counts.swapaxes(0, 1) + PRIOR_EXAMPLES * prior_rates
        )
        rates = _normalize_counts(
            smoothed.clip(prior_rates / max_drift, prior_rates * max_drift)
        )
        weights += (
            sum_by_feature(labels - _sigmoid(prior_logits)) - penalty * weights
        ) / curvature
        weights[is_cue], prev_labels = weights[is_cue].clip(0), labels
    return Classifier(rates, dict(zip(names.tolist(), weights.tolist())))


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=-1, keepdims=True)


def _log_likelihood_ratios(rates: np.ndarray) -> np.ndarray:
    """Return each vote's contribution to the log-odds, indexed by labeler and vote."""
    log_rates = np.log(np.maximum(rates, np.exp(-_MAX_LOG_ODDS)))
    return log_rates[:, 1] - log_rates[:, 0]


def _sigmoid(log_odds: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-log_odds))

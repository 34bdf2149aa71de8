"""Estimate the accuracy of overlapping heuristic labeling functions without ground truth.

Implements the two-class Dawid-Skene model (1979). Each labeling function has separate accuracies
on good and junk documents, and abstentions carry no information. Expectation-maximization (EM)
alternates between updating document posteriors and those accuracies. Documents with identical
votes have the same posterior, so fitting only needs the count of each vote pattern.
"""

from dataclasses import dataclass

import numpy as np

GOOD, ABSTAIN, JUNK = 1, 0, -1

# Pseudocounts of correct and incorrect votes per labeling function and class. They prevent label
# switching and regularize the accuracies on small or imbalanced corpora.
_IMAGINED_RIGHT, _IMAGINED_WRONG = 4.0, 1.0

_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LabelModel:
    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_junk: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each document is good, given its row of votes."""
        good_accuracy = self.accuracy_on_good
        junk_accuracy = self.accuracy_on_junk
        return sigmoid(
            np.log(self.good_share / (1 - self.good_share))
            + (votes == GOOD) @ np.log(good_accuracy / (1 - junk_accuracy))
            + (votes == JUNK) @ np.log((1 - good_accuracy) / junk_accuracy)
        )


def fit_label_model(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Run EM on the distinct vote patterns and their counts until the posteriors converge."""

    def estimate_accuracy(weights: np.ndarray, label: int) -> np.ndarray:
        correct_votes = weights @ (patterns == label) + _IMAGINED_RIGHT
        return correct_votes / (
            correct_votes + weights @ (patterns == -label) + _IMAGINED_WRONG
        )

    # Each heuristic detects only one kind of junk, so junk votes initially outweigh a majority.
    p_good = 0.4 ** (patterns == JUNK).sum(axis=1)
    while True:
        prior = (counts @ p_good + 1) / (counts.sum() + 2)
        good_accuracy = estimate_accuracy(counts * p_good, GOOD)
        junk_accuracy = estimate_accuracy(counts * (1 - p_good), JUNK)
        model = LabelModel(float(prior), good_accuracy, junk_accuracy)
        prev_p_good = p_good
        p_good = model.posterior(patterns)
        if counts @ np.abs(p_good - prev_p_good) <= _TOLERANCE * counts.sum():
            return model


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)

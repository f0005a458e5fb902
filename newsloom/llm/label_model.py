"""Estimate the accuracy of heuristic labellers from their agreement, without ground truth.

Implements the Dawid-Skene (1979) model: each document has a latent class, good or bad, and each
labeller has a separate accuracy for each class.
"""

from dataclasses import dataclass

import numpy as np

GOOD, ABSTAIN, BAD = 1, 0, -1

# Prior accuracies, weighted as ``PRIOR_VOTES`` pseudo-observations. A heuristic rarely rejects a
# good document, but detects only some kinds of bad document.
PRIOR_ACCURACY_ON_GOOD = 0.99
PRIOR_ACCURACY_ON_BAD = 0.5
PRIOR_VOTES = 10


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document and each labeller's per-class accuracy."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @property
    def prior_log_odds(self) -> float:
        """The prior log odds that a document is good."""
        return float(np.log(self.good_share / (1 - self.good_share)))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of votes."""
        sensitivity = self.accuracy_on_good
        specificity = self.accuracy_on_bad
        log_odds = (
            self.prior_log_odds
            + (votes == GOOD) @ np.log(sensitivity / (1 - specificity))
            + (votes == BAD) @ np.log((1 - sensitivity) / specificity)
        )
        return logistic(log_odds)

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, max_iterations: int = 500
    ) -> "LabelModel":
        """Fit the model by expectation-maximisation on rows of ``votes`` weighted by ``counts``.

        Documents with at least two ``BAD`` votes are initialised as bad, which breaks the
        symmetry between the two latent classes.
        """
        p_good = np.clip(1 - (votes == BAD).sum(axis=1) / 2, 0, 1)

        def estimate_accuracy(
            weights: np.ndarray, label: int, prior: float
        ) -> np.ndarray:
            correct = weights @ (votes == label)
            total = weights @ (votes != ABSTAIN)
            return (correct + prior * PRIOR_VOTES) / (total + PRIOR_VOTES)

        for _ in range(max_iterations):
            model = cls(
                (counts @ p_good + 1) / (counts.sum() + 2),
                estimate_accuracy(counts * p_good, GOOD, PRIOR_ACCURACY_ON_GOOD),
                estimate_accuracy(counts * (1 - p_good), BAD, PRIOR_ACCURACY_ON_BAD),
            )
            prev_p_good = p_good
            p_good = model.posterior(votes)
            if np.allclose(prev_p_good, p_good, rtol=0, atol=1e-7):
                break
        return model


def logistic(log_odds: np.ndarray | float) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return (1 + np.tanh(np.divide(log_odds, 2))) / 2

"""Sparse multinomial logistic regression with FTRL-Proximal (McMahan et al., 2013) and temperature scaling."""

from dataclasses import dataclass

import numpy as np

_TEMPERATURES = np.geomspace(0.02, 50, 400)


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader optimiser with per-coordinate learning rates and elastic-net penalties.

    The state is an array of shape (2, features, classes) holding the adjusted gradient sums and the
    sums of squared gradients. A weight is exactly 0 unless its absolute adjusted gradient sum exceeds ``l1``.
    """

    rate: float = 1.0
    smoothing: float = 0.1
    l1: float = 0.02
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss."""
        gradient_sums, squared_sums = state
        soft_thresholded = np.sign(gradient_sums) * np.maximum(
            np.abs(gradient_sums) - self.l1, 0
        )
        return -soft_thresholded / (
            (self.smoothing + np.sqrt(squared_sums)) / self.rate + self.l2
        )

    def learn(
        self,
        state: np.ndarray,
        feature_indices: np.ndarray,
        values: np.ndarray,
        label: int,
    ) -> None:
        """Update the state in place with one sparse example."""
        active_state = state[:, feature_indices]
        weights = self.weights(active_state)
        errors = np.exp(log_softmax(values @ weights))
        errors[label] -= 1
        gradients = np.outer(values, errors)
        squared_sums = active_state[1] + gradients**2
        state[0, feature_indices] += (
            gradients
            - (np.sqrt(squared_sums) - np.sqrt(active_state[1])) / self.rate * weights
        )
        state[1, feature_indices] = squared_sums


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Compute class log-probabilities along the last axis."""
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that maximises the likelihood of the held-out labels, or 1 if there are none.

    Label smoothing is applied, equivalent to one extra example with a random label. Without it, a
    perfectly classified set would drive the temperature to 0 and every prediction's confidence to 1.
    """
    if not len(labels):
        return 1.0
    num_examples, num_classes = logits.shape
    targets = (num_examples * np.eye(num_classes)[labels] + 1 / num_classes) / (
        num_examples + 1
    )
    return float(
        max(
            _TEMPERATURES,
            key=lambda temperature: (targets * log_softmax(logits / temperature)).sum(),
        )
    )

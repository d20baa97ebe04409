"""FTRL-proximal logistic regression (McMahan et al., "Ad click prediction", KDD 2013).

Each coordinate has its own learning rate, which decays as its gradients accumulate, so rare words
are learned as quickly as common ones. A coordinate whose accumulated gradient stays within `l1` has
a weight of exactly zero, leaving a sparse model with a few hundred weights out of millions.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

# Fixed intercept: without other evidence, a text is unlikely to be in the positive class.
PRIOR_LOG_ODDS = -2.0


def sigmoid(margin: float | np.ndarray) -> float | np.ndarray:
    """Convert log-odds to a probability without overflow."""
    return 0.5 + 0.5 * np.tanh(margin / 2)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-proximal optimizer.

    The per-coordinate learning rate is `alpha / (beta + sqrt(sum of squared gradients))`.
    """

    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.0

    def fit(
        self, examples: Iterable[tuple[np.ndarray, np.ndarray, float]], n_features: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train online on sparse `(indices, values, label)` examples, each with unique indices.

        Returns the indices and values of the non-zero weights.
        """
        # As in the paper, z accumulates adjusted gradients and n accumulates squared gradients.
        z, n = np.zeros((2, n_features), np.float32)
        for indices, values, label in examples:
            old_z, old_n = z[indices], n[indices]
            weights = self._weights(old_z, old_n)
            gradient = (sigmoid(PRIOR_LOG_ODDS + weights @ values) - label) * values
            new_n = old_n + gradient**2
            sigma = (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha
            z[indices], n[indices] = old_z + gradient - sigma * weights, new_n
        active = np.flatnonzero(np.abs(z) > self.l1)
        return active, self._weights(z[active], n[active])

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        soft_thresholded = z.clip(-self.l1, self.l1) - z
        return soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

"""The gradient descent optimiser used to fit the small models in this package."""

import numpy as np

# Decay rates for the first and second moment estimates, as proposed by Kingma and Ba.
MEAN_DECAY, SQUARE_DECAY = 0.9, 0.999
EPSILON = 1e-8


class Adam:
    """Adam with in-place updates and linear learning rate decay to zero over ``n_steps``."""

    def __init__(
        self, parameters: list[np.ndarray], learning_rate: float, n_steps: int
    ) -> None:
        self._states = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate = learning_rate
        self._n_steps = n_steps
        self._done = 0

    def descend(self, gradients: list[np.ndarray]) -> None:
        """Apply one update step. ``gradients`` must be in the same order as the parameters."""
        learning_rate = self._rate * (1 - self._done / self._n_steps)
        self._done += 1
        for (param, first_moment, second_moment), grad in zip(
            self._states, gradients, strict=True
        ):
            first_moment += (1 - MEAN_DECAY) * (grad - first_moment)
            second_moment += (1 - SQUARE_DECAY) * (grad**2 - second_moment)
            denominator = (
                np.sqrt(second_moment / (1 - SQUARE_DECAY**self._done)) + EPSILON
            )
            param -= (
                learning_rate
                * first_moment
                / (1 - MEAN_DECAY**self._done)
                / denominator
            )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without risk of overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2

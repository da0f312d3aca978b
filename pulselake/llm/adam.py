"""The Adam optimiser (Kingma and Ba, 2015), used to train small models on sampled data."""

import numpy as np

_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.99
_EPSILON = 1e-8


class Adam:
    """Updates `params` in place, decaying `learning_rate` linearly to zero over `steps` steps."""

    def __init__(self, params: np.ndarray, learning_rate: float, steps: int):
        self._values = params
        self._rate = learning_rate
        self._steps = steps
        self._taken = 0
        self._mean = np.zeros_like(params)
        self._square = np.zeros_like(params)

    def step(
        self, gradient: np.ndarray, row_indices: np.ndarray | slice = slice(None)
    ) -> None:
        """Apply one update. For a sparse update, `gradient` covers only `row_indices`, which must be unique."""
        learning_rate = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        self._mean[row_indices] += (1 - _MEAN_DECAY) * (
            gradient - self._mean[row_indices]
        )
        self._square[row_indices] += (1 - _SQUARE_DECAY) * (
            gradient**2 - self._square[row_indices]
        )
        first_moment = self._mean[row_indices] / (1 - _MEAN_DECAY**self._taken)
        second_moment = self._square[row_indices] / (1 - _SQUARE_DECAY**self._taken)
        self._values[row_indices] -= (
            learning_rate * first_moment / (np.sqrt(second_moment) + _EPSILON)
        )


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * x)

"""The Adam optimiser (Kingma and Ba, 2015) for small models trained in NumPy."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


class Adam:
    """Adam optimiser that updates the given parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray]) -> None:
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        for (param, exp_avg, exp_avg_sq), gradient in zip(
            self._state, gradients, strict=True
        ):
            exp_avg += (1 - _MEAN_DECAY) * (gradient - exp_avg)
            exp_avg_sq += (1 - _SQUARE_DECAY) * (gradient**2 - exp_avg_sq)
            denominator = np.sqrt(exp_avg_sq / (1 - _SQUARE_DECAY**self._steps)) + 1e-8
            param -= (
                learning_rate * exp_avg / (1 - _MEAN_DECAY**self._steps) / denominator
            )

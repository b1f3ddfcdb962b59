"""Adam optimizer (Kingma and Ba, 2015) for training the small models."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


class Adam:
    """Updates `parameters` in place, decaying `learning_rate` linearly to zero over `steps`."""

    def __init__(
        self,
        parameters: Sequence[np.ndarray],
        learning_rate: float | Sequence[float],
        steps: int,
    ):
        self._parameters = parameters
        self._steps = steps
        self._done = 0
        self._rates = np.broadcast_to(learning_rate, len(parameters)).tolist()
        self._moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        lr_decay = 1 - self._done / self._steps
        self._done += 1
        scale = (
            lr_decay
            * (1 - _SQUARE_DECAY**self._done) ** 0.5
            / (1 - _MEAN_DECAY**self._done)
        )
        for param, grad, lr, (exp_avg, exp_avg_sq) in zip(
            self._parameters, gradients, self._rates, self._moments
        ):
            exp_avg += (1 - _MEAN_DECAY) * (grad - exp_avg)
            exp_avg_sq += (1 - _SQUARE_DECAY) * (grad**2 - exp_avg_sq)
            param -= lr * scale * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)

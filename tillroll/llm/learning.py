"""Numerical utilities shared by the trained models."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


class Adam:
    """Adam optimiser that updates a single parameter array in place (Kingma and Ba, 2015)."""

    MEAN_DECAY, SQUARE_DECAY = 0.9, 0.99

    def __init__(self, params: np.ndarray):
        self._values = params
        self._moments = np.zeros((2, *params.shape), params.dtype)
        self._steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self._values -= self._change(self._moments, gradient, learning_rate)

    def step_rows(
        self, rows: np.ndarray, gradient: np.ndarray, learning_rate: float
    ) -> None:
        """Apply a sparse update to ``rows``, which must be distinct. ``gradient`` covers only those rows."""
        moments = self._moments.take(rows, axis=1)
        updated_params = self._values.take(rows, axis=0) - self._change(
            moments, gradient, learning_rate
        )
        for matrix, updated_rows in zip(
            (self._values, *self._moments), (updated_params, *moments)
        ):
            _row_view(matrix).put(
                rows, _row_view(updated_rows.astype(matrix.dtype, copy=False))
            )

    def _change(
        self, moments: np.ndarray, gradient: np.ndarray, learning_rate: float
    ) -> np.ndarray:
        self._steps += 1
        first_moment, second_moment = moments
        first_moment += (1 - self.MEAN_DECAY) * (gradient - first_moment)
        second_moment += (1 - self.SQUARE_DECAY) * (gradient * gradient - second_moment)
        bias_correction = (1 - self.SQUARE_DECAY**self._steps) ** 0.5 / (
            1 - self.MEAN_DECAY**self._steps
        )
        return (
            learning_rate
            * bias_correction
            * first_moment
            / (np.sqrt(second_moment) + 1e-8)
        )


def _row_view(matrix: np.ndarray) -> np.ndarray:
    """Return a view with one element per row. NumPy copies single elements much faster than short rows."""
    return matrix.view((np.void, matrix.itemsize * matrix.shape[1]))

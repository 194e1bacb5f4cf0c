"""A NumPy causal self-attention network over overlapping windows, with forward and backward passes."""

from dataclasses import dataclass
from functools import cache
from math import e, gcd, log2, prod
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Logits are clipped to this magnitude, which keeps exp finite without computing each row's maximum.
_LOGIT_LIMIT = 20
_BITS_PER_NAT = log2(e)

# Tall, narrow matrices are multiplied in tiles of this many rows, for which BLAS has kernels that are twice as fast.
_TILE_ROWS = 384
_CACHE_LINE_BYTES = 64


@dataclass(frozen=True)
class ModelShape:
    """Network dimensions. A window's first ``overlap`` positions are context only; the previous window scores them."""

    window: int = 32
    overlap: int = 8
    width: int = 16
    hidden: int = 32
    classes: int = 64

    def __post_init__(self):
        if not 0 <= self.overlap < self.window or self.width % 2 or self.classes < 2:
            raise ValueError(
                "overlap must be less than window, width even, and classes at least 2"
            )

    @property
    def stride(self) -> int:
        return self.window - self.overlap


class Windows:
    """Sliding windows over id sequences, in which every id and one trailing ``boundary`` is scored exactly once.

    Sequences are padded with ``boundary`` at both ends, so no window spans two sequences.
    """

    def __init__(self, sequences: list[np.ndarray], boundary: int, shape: ModelShape):
        target_counts = np.array([len(ids) + 1 for ids in sequences])
        num_windows = -(-target_counts // shape.stride)
        sequence_starts = np.concatenate(
            [[0], np.cumsum(shape.overlap + 1 + num_windows * shape.stride)]
        )
        padded = np.full(sequence_starts[-1], boundary, sequences[0].dtype)
        for start, ids in zip(sequence_starts + shape.overlap + 1, sequences):
            padded[start : start + len(ids)] = ids
        self.owners = np.repeat(np.arange(len(sequences)), num_windows)
        offsets = (
            np.arange(num_windows.sum())
            - (np.cumsum(num_windows) - num_windows)[self.owners]
        ) * shape.stride
        self._starts = sequence_starts[self.owners] + offsets
        self._unscored = target_counts[self.owners] - offsets
        self._views = sliding_window_view(padded, shape.window + 1)
        self._shape = shape

    def __len__(self) -> int:
        return len(self.owners)

    def take(
        self, indices: np.ndarray | slice
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the selected windows' input ids, the targets of their last ``stride`` positions, and the loss mask."""
        ids = self._views[self._starts[indices]]
        loss_mask = np.arange(self._shape.stride) < self._unscored[indices, None]
        return ids[:, :-1], ids[:, self._shape.overlap + 1 :], loss_mask


class Weights(NamedTuple):
    embedding: np.ndarray
    position: np.ndarray
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def random(
        cls, rows: int, class_priors: np.ndarray, shape: ModelShape, seed: int
    ) -> "Weights":
        """Initialise weights for ``rows`` embeddings so that the untrained model predicts the class priors."""
        normal = np.random.default_rng(seed).normal
        square = (shape.width, shape.width)
        arrays = (
            normal(0, 0.3, (rows, shape.width)),
            normal(0, 0.3, (shape.window, shape.width)),
            *(
                normal(0, shape.width**-0.5, size)
                for size in (square, square, square, (shape.width, shape.hidden))
            ),
            np.zeros(shape.hidden),
            np.zeros((shape.hidden, len(class_priors))),
            np.log(class_priors),
        )
        return cls(*(array.astype(np.float32) for array in arrays))

    def flat(self) -> np.ndarray:
        return np.concatenate([array.ravel() for array in self])

    def over(self, flat: np.ndarray) -> "Weights":
        """Return weights of the same shapes as views into ``flat``."""
        parts = np.split(flat, np.cumsum([array.size for array in self])[:-1])
        return Weights(*(part.reshape(array.shape) for part, array in zip(parts, self)))

    def moved(self, delta: np.ndarray) -> "Weights":
        """Return a copy with ``delta`` added to the flattened weights."""
        return self.over((self.flat() + delta).astype(self.embedding.dtype))


class Pass:
    """A forward pass of one batch through masked attention, a residual connection, a hidden layer and a softmax.

    ``rows`` holds the embedding index for each position of each window. Every position after the overlap attends to
    itself and to earlier positions, and predicts the class of the next id. ``spent`` is an earlier pass of the same
    network whose buffers may be reused; it must not be used afterwards.
    """

    def __init__(
        self,
        weights: Weights,
        rows: np.ndarray,
        shape: ModelShape,
        spent: "Pass | None" = None,
    ):
        can_reuse = spent is not None and len(spent._rows) == len(rows)
        work = spent._work if can_reuse else _Workspace(len(rows), weights, shape)
        self._weights = weights
        self._rows = rows
        self._shape = shape
        self._work = work
        np.add(weights.embedding.take(rows, axis=0), weights.position, out=work.inputs)
        work.own.windows[:] = work.inputs[:, shape.overlap :]
        # Folding the key projection into the queries and projecting values after attention is equivalent and cheaper.
        self._query_key = weights.query @ weights.key.T * shape.width**-0.5
        _matmul(work.own, self._query_key, work.queries)
        # BLAS multiplies small matrices three times as fast if the second operand is not a transposed view.
        work.input_columns[:] = work.inputs.mT
        scores = np.matmul(
            work.queries.windows, work.input_columns, out=work.attention.windows
        )
        attention = np.exp(
            scores.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=scores), out=scores
        )
        attention *= _causal_mask(shape)
        attention *= 1 / _row_sums(work.attention)
        np.matmul(attention, work.inputs, out=work.context.windows)
        residual = _matmul(work.context, weights.value, work.mixed)
        residual += work.own.places
        hidden = _matmul(work.mixed, weights.hidden, work.hidden)
        hidden += weights.hidden_bias
        np.tanh(hidden, out=hidden)
        # Factor exp(logit + bias) as exp(logit) * prior, so the bias is never added to the widest array.
        bits = _matmul(work.hidden, weights.output * _BITS_PER_NAT, work.lifts)
        limit = _LOGIT_LIMIT * _BITS_PER_NAT
        self._lifts = np.exp2(bits.clip(-limit, limit, out=bits), out=bits)
        self._priors = np.exp(weights.output_bias)
        self._total_odds = self._lifts @ self._priors

    def log_probabilities(self, targets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of the target class at each output position."""
        ratios = self._lifts.take(self._cells(targets)) / self._total_odds
        return np.log(ratios.reshape(targets.shape) * self._priors.take(targets))

    def gradients(
        self, targets: np.ndarray, loss_mask: np.ndarray
    ) -> tuple[np.ndarray, Weights]:
        """Return the embedding rows used and the mean cross-entropy gradients, with the embedding's limited to them.

        This overwrites the buffers of the pass, which must not be used afterwards.
        """
        weights = self._weights
        shape = self._shape
        work = self._work
        loss_weights = loss_mask.ravel().astype(self._lifts.dtype) / int(
            np.count_nonzero(loss_mask)
        )
        # The gradient with respect to the logits, still to be multiplied by the priors.
        d_logits = work.lifts
        d_logits.places *= (loss_weights / self._total_odds)[:, None]
        d_logits.places.ravel()[
            self._cells(targets)
        ] -= loss_weights / self._priors.take(targets.ravel())
        d_output = _outer_sum(work.hidden, d_logits)
        d_output_bias = _column_sums(d_logits)
        d_hidden = _matmul(d_logits, (weights.output * self._priors).T, work.by_hidden)
        hidden = work.hidden.places
        d_hidden *= np.subtract(1, np.square(hidden, out=hidden), out=hidden)
        # Consume each buffer while it is still in the CPU cache, then reuse it for a later result.
        d_hidden_bias = _column_sums(work.by_hidden)
        d_hidden_weights = _outer_sum(work.mixed, work.by_hidden)
        d_residual = work.mixed
        d_context = work.by_context
        d_queries = work.by_context
        d_query_inputs = work.own
        _matmul(work.by_hidden, weights.hidden.T, d_residual)
        d_value = _outer_sum(work.context, d_residual)
        work.context.places *= _matmul(d_residual, weights.value.T, d_context)
        expected_grad = _row_sums(work.context)
        d_inputs = work.input_columns.reshape(work.inputs.shape)
        d_scores = np.matmul(
            d_context.windows, work.input_columns, out=work.by_scores.windows
        )
        np.matmul(work.attention.windows.mT, d_context.windows, out=d_inputs)
        d_scores -= expected_grad
        d_scores *= work.attention.windows
        np.matmul(d_scores, work.inputs, out=d_queries.windows)
        d_inputs += np.matmul(d_scores.mT, work.queries.windows, out=work.inputs)
        d_query_key = _outer_sum(work.own, d_queries) * shape.width**-0.5
        _matmul(d_queries, self._query_key.T, d_query_inputs)
        d_query_inputs.places += d_residual.places
        d_inputs[:, shape.overlap :] += d_query_inputs.windows
        used_rows, d_embedding = _sum_by_row(
            self._rows.ravel(), d_inputs.reshape(-1, shape.width)
        )
        return used_rows, Weights(
            embedding=d_embedding,
            position=d_inputs.sum(axis=0),
            query=d_query_key @ weights.key,
            key=d_query_key.T @ weights.query,
            value=d_value,
            hidden=d_hidden_weights,
            hidden_bias=d_hidden_bias,
            output=d_output * self._priors,
            output_bias=d_output_bias * self._priors,
        )

    def _cells(self, targets: np.ndarray) -> np.ndarray:
        return self._work.first_cells + targets.ravel()


class _RowBuffer:
    """A buffer with one row per output position, viewed as a matrix (``places``), by tile and by window."""

    def __init__(self, windows: np.ndarray):
        self.windows = windows
        self.places = windows.reshape(-1, windows.shape[-1])
        self.tiles = windows.reshape(
            -1, gcd(len(self.places), _TILE_ROWS), windows.shape[-1]
        )


class _Workspace:
    """Preallocated buffers for a pass over ``batch_size`` windows. The ``by_*`` buffers hold gradients."""

    def __init__(self, batch_size: int, weights: Weights, shape: ModelShape):
        dtype = weights.embedding.dtype

        def allocate(num_columns: int) -> _RowBuffer:
            return _RowBuffer(
                _aligned_empty((batch_size, shape.stride, num_columns), dtype)
            )

        self.inputs = _aligned_empty((batch_size, shape.window, shape.width), dtype)
        self.input_columns = _aligned_empty(
            (batch_size, shape.width, shape.window), dtype
        )
        self.own = allocate(shape.width)
        self.queries = allocate(shape.width)
        self.mixed = allocate(shape.width)
        self.attention = allocate(shape.window)
        self.by_scores = allocate(shape.window)
        self.context = allocate(shape.width)
        self.by_context = allocate(shape.width)
        self.hidden = allocate(shape.hidden)
        self.by_hidden = allocate(shape.hidden)
        self.lifts = allocate(len(weights.output_bias))
        self.first_cells = np.arange(
            0, self.lifts.places.size, len(weights.output_bias)
        )


def _aligned_empty(size: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Like ``np.empty``, but cache-line aligned so that wide SIMD loads do not straddle two cache lines."""
    buffer = np.empty(prod(size) * dtype.itemsize + _CACHE_LINE_BYTES, np.uint8)
    return np.ndarray(size, dtype, buffer, -buffer.ctypes.data % _CACHE_LINE_BYTES)


@cache
def _causal_mask(shape: ModelShape) -> np.ndarray:
    """Return a mask that is 1 where an output position may attend and 0 for future positions."""
    return np.tri(shape.stride, shape.window, shape.overlap, np.float32)


@cache
def _ones(length: int, dtype: np.dtype) -> np.ndarray:
    return np.ones(length, dtype)


def _matmul(buffer: _RowBuffer, matrix: np.ndarray, out: _RowBuffer) -> np.ndarray:
    """Compute ``buffer @ matrix`` into ``out`` and return it with one row per position."""
    np.matmul(buffer.tiles, np.ascontiguousarray(matrix), out=out.tiles)
    return out.places


def _outer_sum(left: _RowBuffer, right: _RowBuffer) -> np.ndarray:
    """Compute ``left.T @ right``."""
    return (left.tiles.mT @ right.tiles).sum(axis=0)


def _row_sums(buffer: _RowBuffer) -> np.ndarray:
    """Return the row sums as one column per window. Several times faster than ``sum`` for short rows."""
    return (buffer.places @ _ones(buffer.places.shape[1], buffer.places.dtype)).reshape(
        len(buffer.windows), -1, 1
    )


def _column_sums(buffer: _RowBuffer) -> np.ndarray:
    return buffer.places.T @ _ones(len(buffer.places), buffer.places.dtype)


def _sum_by_row(rows: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct row indices and the vector sum for each. A complex view adds two floats at a time."""
    slots = np.bincount(rows)
    pairs = vectors.view(np.result_type(vectors, np.complex64))
    used_rows = np.flatnonzero(slots > 0)
    width = pairs.shape[1]
    slots[used_rows] = np.arange(len(used_rows))
    sums = np.zeros((len(used_rows), width), pairs.dtype)
    flat_indices = (
        np.arange(sums.size).reshape(sums.shape).take(slots.take(rows), axis=0)
    )
    np.add.at(sums.ravel(), flat_indices.ravel(), pairs.ravel())
    return used_rows, sums.view(vectors.dtype)

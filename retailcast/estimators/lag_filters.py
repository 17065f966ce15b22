"""Lag polynomial filters, vectorised across candidate models.

A polynomial is a row of coefficients starting at lag 0. Time is the last axis unless noted.
"""

import math

import numpy as np

BLOCK_SIZE = 16
# Number of float64 values per CPU cache line.
CACHE_LINE_VALUES = 8


def aligned_zeros(*shape: int) -> np.ndarray:
    """Allocate a cache-line-aligned zero array so SIMD accesses do not span two cache lines."""
    size = math.prod(shape)
    buffer = np.zeros(size + CACHE_LINE_VALUES)
    return buffer[-(buffer.ctypes.data // buffer.itemsize) % CACHE_LINE_VALUES :][
        :size
    ].reshape(shape)


def lag_matrix(values: np.ndarray, n_terms: int, n_extra: int = 0) -> np.ndarray:
    """Stack lags 0 to ``n_terms - 1`` of a series, zero-padded and extended by ``n_extra`` steps.

    ``polynomial @ lag_matrix(values, n_terms)`` applies the polynomial to the series.
    """
    *batch, length = values.shape
    width = length + max(n_terms, n_extra)
    rows = np.zeros((*batch, n_terms, width + 1))
    rows[..., :length] = values[..., None, :]
    # Reshaping identical rows to be one element narrower shifts row k right by k positions.
    shifted = rows.reshape(*batch, n_terms * (width + 1))[..., : n_terms * width]
    return shifted.reshape(*batch, n_terms, width)[..., : length + n_extra]


def apply_lag_factor(
    coefficients: np.ndarray, lag_step: int, values: np.ndarray
) -> np.ndarray:
    """Apply ``1 + c_1 B^s + c_2 B^(2s) + ...`` to each model's ``values``, for ``s = lag_step``."""
    filtered = values.copy(order="K") if coefficients.size else values
    for k, coefficient in enumerate(coefficients.T, start=1):
        filtered[..., k * lag_step :] += (
            coefficient[:, None, None] * values[..., : -k * lag_step]
        )
    return filtered


def is_invertible(coefficients: np.ndarray) -> np.ndarray:
    """Check that all roots lie outside the unit circle. ``coefficients`` omits the leading 1."""
    invertible = np.ones(len(coefficients), dtype=bool)
    while coefficients.size:
        remaining = coefficients[:, :-1]
        reflection = coefficients[:, -1:]
        invertible &= np.abs(reflection[:, 0]) < 1
        coefficients = (remaining - reflection * remaining[:, ::-1]) / (
            1 - reflection**2
        )
    return invertible


def _multiply_blocks(blocks: np.ndarray, matrices: np.ndarray) -> np.ndarray:
    """Multiply each model's blocks by its matrix in a single batched matrix multiplication."""
    n_models, n_series, n_blocks, width = blocks.shape
    product = blocks.reshape(n_models, n_series * n_blocks, width) @ matrices
    return product.reshape(n_models, n_series, n_blocks, matrices.shape[-1])


def _scan_block_states(tails: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """Compute each block's initial state from the ``tails`` of the blocks' zero-state responses.

    Uses a prefix scan that merges adjacent blocks, halving the problem each time (Blelloch, 1990).
    """
    n_blocks = tails.shape[2]
    if n_blocks < 2:
        return np.zeros(tails.shape)
    if n_blocks % 2:
        tails = np.concatenate([tails, tails[:, :, -1:]], axis=2)
    even = tails[:, :, 0::2]
    odd = tails[:, :, 1::2]
    initial_states = np.empty(tails.shape)
    initial_states[:, :, 0::2] = pair_states = _scan_block_states(
        _multiply_blocks(even, transition) + odd, transition @ transition
    )
    np.add(
        _multiply_blocks(pair_states, transition), even, out=initial_states[:, :, 1::2]
    )
    return initial_states[:, :, :n_blocks]


class BlockRecursiveFilter:
    """Solves ``polynomial(B) output = input`` from a zero initial state.

    The lag-0 coefficient must be 1. The time axis is split into blocks. One matrix product solves
    all blocks, and a prefix scan propagates state between them, avoiding a Python loop over days.
    """

    def __init__(self, polynomials: np.ndarray):
        n_models, n_terms = polynomials.shape
        self.degree = n_terms - 1
        self.block = max(BLOCK_SIZE, n_terms)
        impulse_response = np.zeros((n_models, self.degree + self.block))
        impulse_response[:, self.degree] = 1
        feedback = -polynomials[:, :0:-1]
        for t in range(1, self.block):
            impulse_response[:, self.degree + t] = np.vecdot(
                feedback, impulse_response[:, t : self.degree + t]
            )
        self.within = lag_matrix(impulse_response[:, self.degree :], self.block)
        carryover = lag_matrix(polynomials, n_terms, self.block - 1)[
            :, :-1, self.degree :
        ]
        self.carried = -carryover @ self.within

    def solve(self, inputs: np.ndarray) -> np.ndarray:
        """Filter ``inputs`` of shape (n_models, n_series, n_steps), for any number of series."""
        if not self.degree:
            return inputs
        n_models, n_series, n_steps = inputs.shape
        if n_padding := -n_steps % self.block:
            inputs = np.concatenate(
                [inputs, np.zeros((n_models, n_series, n_padding))], axis=2
            )
        n_blocks = inputs.shape[-1] // self.block
        blocks = _multiply_blocks(
            inputs.reshape(n_models, n_series, n_blocks, self.block), self.within
        )
        tail = slice(self.block - self.degree, None)
        blocks += _multiply_blocks(
            _scan_block_states(blocks[..., tail], self.carried[..., tail]), self.carried
        )
        return blocks.reshape(inputs.shape)[..., :n_steps]


class StreamingRecursiveFilter:
    """Inverts ``apply_lag_factor`` in place on each time chunk written to ``buffer``.

    This needs far less arithmetic than ``BlockRecursiveFilter`` but loops over days in Python, so
    it is faster only with many models. ``buffer`` has shape (time, series, models), and its length
    must be a multiple of ``lag_step``.
    """

    def __init__(self, coefficients: np.ndarray, lag_step: int, buffer: np.ndarray):
        flat = buffer.reshape(len(buffer), -1)
        chunk = flat if lag_step == 1 else flat.reshape(-1, lag_step, flat.shape[1])
        n_terms = coefficients.shape[1]
        shape = chunk.shape[1:]
        self.before, weights = aligned_zeros(2, n_terms, *shape)
        weights.reshape(n_terms, -1, len(coefficients))[:] = coefficients.T[:, None]
        self.last = chunk[-n_terms:]
        self.scratch = aligned_zeros(*shape)
        steps = [*self.before, *chunk]
        lag_weights = list(enumerate(weights, start=1))
        self.updates = [
            (steps[t], weight, steps[t - lag])
            for t in range(n_terms, len(steps))
            for lag, weight in lag_weights
        ]

    def advance(self) -> None:
        """Filter the next chunk."""
        multiply = np.multiply
        subtract = np.subtract
        scratch = self.scratch
        for current, weight, lagged in self.updates:
            subtract(current, multiply(weight, lagged, scratch), current)
        self.before[:] = self.last


class StreamingDelay:
    """Copies each chunk of ``source`` to ``target``, delayed by ``lag``. Time is the first axis."""

    def __init__(self, source: np.ndarray, lag: int, target: np.ndarray):
        buffer = np.zeros(source[:lag].shape)
        self.copies = (
            (target[:lag], buffer),
            (target[lag:], source[:-lag]),
            (buffer, source[-lag:]),
        )

    def advance(self) -> None:
        """Copy the next chunk."""
        for target, source in self.copies:
            target[:] = source

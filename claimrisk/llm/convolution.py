"""Batched exact pattern matching using number-theoretic transforms (NTT).

A block matches a window at every offset where the sum of squared differences is 0. One convolution
computes all these sums (Fischer and Paterson 1974). Working modulo primes avoids rounding errors.
"""

from __future__ import annotations

import numpy as np

# (prime, primitive root) pairs. Each prime is below 2^32 and has roots of unity of order 2^27.
_NTT_FIELDS = ((3 * 2**30 + 1, 5), (13 * 2**28 + 1, 3), (17 * 2**27 + 1, 3))


def _powers(base: int, count: int, prime: int) -> np.ndarray:
    powers = np.ones(1, np.uint64)
    while len(powers) < count:
        powers = np.concatenate(
            [powers, powers * pow(base, len(powers), prime) % prime]
        )
    return powers[:count]


def _reduce_mod(values: np.ndarray, prime: int) -> np.ndarray:
    # NumPy uses SIMD instructions for division by a constant, but not for the modulo operator.
    return values - values // prime * prime


def transform(columns: np.ndarray, root: int, prime: int) -> np.ndarray:
    """Compute the NTT of each column. The order of ``root`` must equal the column length."""
    size, num_columns = columns.shape
    twiddles = _powers(root, size // 2, prime)
    values = columns.reshape(1, size * num_columns)
    while len(values) < size:
        even, odd = np.split(values, 2, axis=1)
        odd = _reduce_mod(odd * twiddles[:: size // (2 * len(values)), None], prime)
        values = np.concatenate([even + odd, even + prime - odd])
        # For values below the prime, unsigned subtraction wraps, so the minimum keeps the original.
        np.minimum(values, values - prime, out=values)
    return values


def squared_differences(
    blocks: np.ndarray, windows: np.ndarray, prime: int, generator: int
) -> np.ndarray:
    """Return each block's sum of squared differences modulo ``prime``, one row per window offset.

    Blocks and windows are columns of values below the prime. Window length must be a power of two.
    """
    block_len, window_len = len(blocks), len(windows)
    root = pow(generator, (prime - 1) // window_len, prime)
    reversed_blocks = np.zeros_like(windows)
    reversed_blocks[:block_len] = blocks[::-1]
    spectrum = _reduce_mod(
        transform(reversed_blocks, root, prime) * transform(windows, root, prime), prime
    )
    products = transform(spectrum, pow(root, -1, prime), prime)[block_len - 1 :]

    cum_squares = np.cumsum(
        np.pad(_reduce_mod(windows * windows, prime), ((1, 0), (0, 0))), axis=0
    )
    sums = (
        cum_squares[block_len:]
        - cum_squares[:-block_len]
        + _reduce_mod(blocks * blocks, prime).sum(axis=0)
    )
    return _reduce_mod(
        sums + _reduce_mod(products * (-2 * pow(window_len, -1, prime) % prime), prime),
        prime,
    )


def occurrences(
    blocks: np.ndarray, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and column indices of all exact matches of each block in its window.

    Values must be in [0, 2^31). Primes are applied until their product exceeds the largest possible
    sum, so a sum divisible by all of them must be 0.
    """
    blocks = blocks.astype(np.uint64)
    windows = windows.astype(np.uint64)
    max_sum = len(blocks) * int(max(blocks.max(), windows.max())) ** 2
    columns = np.arange(blocks.shape[1])
    is_match = np.ones((len(windows) - len(blocks) + 1, len(columns)), bool)
    for prime, generator in _NTT_FIELDS:
        is_match &= (
            squared_differences(
                blocks[:, columns], windows[:, columns], prime, generator
            )
            == 0
        )
        has_match = is_match.any(axis=0)
        columns = columns[has_match]
        is_match = is_match[:, has_match]
        max_sum //= prime
        if not max_sum or not len(columns):
            break
    offsets, indices = np.nonzero(is_match)
    return offsets, columns[indices]

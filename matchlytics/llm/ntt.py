"""Batched exact pattern matching using the number-theoretic transform (NTT).

A pattern ``a`` occurs in a window ``b`` at shift ``s`` if and only if the sum of
``(a[i] - b[s + i]) ** 2`` is zero. The cross term is a convolution, computed modulo primes to avoid
rounding error. If the sum is zero modulo primes whose product exceeds it, it is exactly zero.
"""

import numpy as np

MAX_SIZE = 1 << 26

# Primes of the form c * 2**26 + 1, each with a primitive root.
_FIELDS = ((2013265921, 31), (1811939329, 13), (469762049, 3))


def find_occurrences(
    patterns: np.ndarray, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return every ``(shift, column)`` where a ``patterns`` column matches its ``windows`` column.

    Both arrays must contain integers from 0 to ``2**32 - 1``.
    """
    if len(windows) > MAX_SIZE:
        raise ValueError(f"A window may hold at most {MAX_SIZE} numbers")
    patterns = patterns.astype(np.uint64)
    windows = windows.astype(np.uint64)
    max_sum = len(patterns) * int(max(patterns.max(), windows.max())) ** 2
    is_match = np.ones((len(windows) - len(patterns) + 1, patterns.shape[1]), bool)
    for prime, root in _FIELDS:
        active_cols = np.flatnonzero(is_match.any(axis=0))
        if not max_sum or not len(active_cols):
            break
        candidates = patterns.take(active_cols, axis=1), windows.take(
            active_cols, axis=1
        )
        is_match[:, active_cols] &= squared_differences(*candidates, prime, root) == 0
        max_sum //= prime
    return np.nonzero(is_match)


def squared_differences(
    patterns: np.ndarray, windows: np.ndarray, prime: int, root: int
) -> np.ndarray:
    """Compute the sum of squared differences modulo ``prime`` for each shift and column."""
    length, modulus = len(patterns), np.uint64(prime)
    size = 1 << (len(windows) - 1).bit_length()
    omega = pow(root, (prime - 1) // size, prime)
    twiddles, inv_twiddles = (
        _powers(pow(omega, sign, prime), size // 2, prime) for sign in (1, -1)
    )
    padded = (
        np.pad(arr, [(0, size - len(arr)), (0, 0)]) for arr in (patterns[::-1], windows)
    )
    spectrum = np.multiply(*(_forward_ntt(arr, twiddles, modulus) for arr in padded))
    scaled = _inverse_ntt(_mod(spectrum, modulus), inv_twiddles, modulus)
    # The convolution is cyclic, but only shifts that extend past the window wrap around.
    cross_term = scaled[length - 1 : len(windows)] * np.uint64(
        -2 * pow(size, -1, prime) % prime
    )

    cumsum = np.pad(
        np.cumsum(_mod(windows * windows, modulus), axis=0), [(1, 0), (0, 0)]
    )
    squares = (
        cumsum[length:]
        - cumsum[:-length]
        + _mod(patterns * patterns, modulus).sum(axis=0)
    )
    return _mod(squares + cross_term, modulus)


def _forward_ntt(
    values: np.ndarray, twiddles: np.ndarray, modulus: np.uint64
) -> np.ndarray:
    """Return the NTT of each column, in bit-reversed order."""
    values, stride = np.ascontiguousarray(_mod(values, modulus)), len(values) // 2
    while stride:
        low, high, roots = _butterflies(values, twiddles, stride)
        low[:], high[:] = _mod(low + high, modulus), _mod(
            (low + modulus - high) * roots, modulus
        )
        stride //= 2
    return values


def _inverse_ntt(
    values: np.ndarray, twiddles: np.ndarray, modulus: np.uint64
) -> np.ndarray:
    """Invert ``_forward_ntt`` in place, leaving the result scaled by the transform size."""
    stride = 1
    while stride < len(values):
        low, high, roots = _butterflies(values, twiddles, stride)
        product = _mod(high * roots, modulus)
        low[:], high[:] = _mod(low + product, modulus), _mod(
            low + modulus - product, modulus
        )
        stride *= 2
    return values


def _butterflies(
    values: np.ndarray, twiddles: np.ndarray, stride: int
) -> tuple[np.ndarray, ...]:
    """Return views of the row pairs ``stride`` apart and the twiddle factor for each pair."""
    pairs = values.reshape(-1, 2, stride, values.shape[1])
    return pairs[:, 0], pairs[:, 1], twiddles[:: len(twiddles) // stride, None]


def _powers(base: int, count: int, prime: int) -> np.ndarray:
    powers = np.ones(1, np.uint64)
    while len(powers) < count:
        step = np.uint64(pow(base, len(powers), prime))
        powers = np.append(powers, _mod(powers * step, np.uint64(prime)))
    return powers


def _mod(values: np.ndarray, modulus: np.uint64) -> np.ndarray:
    # In NumPy, floor division by a scalar is several times faster than the modulo operator.
    return values - values // modulus * modulus

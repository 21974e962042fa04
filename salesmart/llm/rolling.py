"""Hashes of every k consecutive values, and minima over sliding windows, for whole arrays at once."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


class RollingHash:
    """Polynomial hashes modulo 2^64, mixed; tables of powers grow with the longest input."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, values: np.ndarray, k: int) -> np.ndarray:
        """The hash of ``values[i : i + k]`` for each i; empty when there are fewer than k."""
        n = len(values)
        if n < k:
            return np.empty(0, np.uint64)
        if len(self.up) <= n:
            size = max(1 << 14, 1 << n.bit_length())
            for name, base in (("up", BASE), ("down", INVERSE)):
                powers = np.full(size, base, np.uint64)
                powers[0] = 1
                setattr(self, name, np.multiply.accumulate(powers))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * self.up[:n], out=sums[1:])
        found = (sums[k:] - sums[:-k]) * self.down[: n - k + 1]
        found ^= found >> np.uint64(32)
        found *= np.uint64(0xD6E8FEB86659FD93)
        found ^= found >> np.uint64(29)
        return found


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values

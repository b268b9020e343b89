"""Hashes of any stretch of a sequence, from one pass over it."""

from __future__ import annotations

import numpy as np

#: An odd factor and its inverse modulo 2**64.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)

_powers: dict[int, np.ndarray] = {FACTOR: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def powers(factor: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``factor`` modulo 2**64."""
    if len(_powers[factor]) < count:
        steps = np.full(1 << count.bit_length(), factor, np.uint64)
        steps[0] = 1
        _powers[factor] = np.cumprod(steps)
    return _powers[factor][:count]


class Rolling:
    """Polynomial hashes modulo 2**64 of the stretches of ``values``, an array of random-looking uint64."""

    def __init__(self, values: np.ndarray) -> None:
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(FACTOR, len(values)), out=self.sums[1:])
        self.scale = powers(INVERSE, len(values) + 1)

    def at(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """The hash of the stretch of ``length`` values from each ``start`` on."""
        return (self.sums[start + length] - self.sums[start]) * self.scale[start]

    def every(self, length: int) -> np.ndarray:
        """The hash of the stretch of ``length`` values from every place on where it fits."""
        fits = max(0, len(self.sums) - length)
        return (self.sums[length:length + fits] - self.sums[:fits]) * self.scale[:fits]

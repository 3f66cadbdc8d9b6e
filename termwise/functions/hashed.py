"""Random numbers computed from what they are for, so that no partitioning or retry changes them."""

from __future__ import annotations

import numpy as np

STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit integers whose bits all depend on all bits of ``x``."""
    with np.errstate(over="ignore"):
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
        return x ^ (x >> np.uint64(31))


def uniform(x: np.ndarray) -> np.ndarray:
    """Numbers from 0 to below 1, one per integer of ``x``."""
    return (mixed(x) >> np.uint64(11)) / float(1 << 53)


class Draws:
    """Random values for rows with an id. Each purpose has a number and gives every id one value."""

    def __init__(self, ids: np.ndarray, seed: int):
        with np.errstate(over="ignore"):
            self.start = mixed((ids.astype(np.uint64) + np.uint64(1)) * STEP + mixed(np.array([seed], dtype=np.uint64)))

    def uniform(self, purpose: int) -> np.ndarray:
        with np.errstate(over="ignore"):
            return uniform(self.start + np.uint64(purpose + 1) * STEP)

    def normal(self, purpose: int) -> np.ndarray:
        radius = np.sqrt(-2 * np.log1p(-self.uniform(2 * purpose + (1 << 20))))
        return radius * np.cos(2 * np.pi * self.uniform(2 * purpose + 1 + (1 << 20)))

    def poisson(self, purpose: int, rate: np.ndarray) -> np.ndarray:
        """Counts with small means, up to 12."""
        u, count, chance = self.uniform(purpose), np.zeros(len(rate), dtype=np.int64), np.exp(-rate)
        reached = chance.copy()
        for k in range(1, 13):
            count += u >= reached
            chance = chance * rate / k
            reached += chance
        return count

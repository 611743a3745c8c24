"""A minimal perfect hash over 64-bit keys: n keys take the places 0 to n - 1, at about three bits each."""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np

_GROWTH = 2  # bits of a level for each key that reaches it


def _mix(keys: np.ndarray, level: int) -> np.ndarray:
    """Well spread 64-bit values, another set for every level."""
    x = keys.astype(np.uint64) + np.uint64((0x9E3779B97F4A7C15 * (level + 1)) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class PerfectHash:
    """Each level is a bit array: a key is settled at the first level where its bit is its own."""

    levels: list[np.ndarray]

    @classmethod
    def over(cls, keys: np.ndarray) -> PerfectHash:
        """Built over distinct keys."""
        levels, left = [], keys
        while len(left):
            bits = _mix(left, len(levels)) % np.uint64(_GROWTH * len(left))
            held = np.bincount(bits.astype(np.int64), minlength=_GROWTH * len(left))
            levels.append(held == 1)
            left = left[held[bits.astype(np.int64)] != 1]
        return cls(levels)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of every key. A key that it was not built over gets any place, or -1."""
        found, todo, settled = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for number, level in enumerate(self.levels):
            bits = (_mix(keys[todo], number) % np.uint64(len(level))).astype(np.int64)
            own = level[bits]
            found[todo[own]] = settled + np.cumsum(level)[bits[own]] - 1
            settled += int(level.sum())
            todo = todo[~own]
        return found

    def to_bytes(self) -> bytes:
        return pickle.dumps([(len(level), np.packbits(level)) for level in self.levels])

    @classmethod
    def from_bytes(cls, stored: bytes) -> PerfectHash:
        return cls([np.unpackbits(bits, count=size).astype(bool) for size, bits in pickle.loads(stored)])

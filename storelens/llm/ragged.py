"""Numpy helpers for batches of texts held as one flat array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix64(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of each element (the finaliser of splitmix64)."""
    x = x + _ODD
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices ``start, start + 1, ...`` of every range, one range after the other."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.arange(total, dtype=np.int64) + np.repeat(starts - before, lengths)


def groups_by_size(sizes: list[int], most: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of items whose sizes sum to about ``most``; a larger item stands alone."""
    begin, total = 0, 0
    for i, size in enumerate(sizes):
        if i > begin and total + size > most:
            yield begin, i
            begin, total = i, 0
        total += size
    if begin < len(sizes):
        yield begin, len(sizes)


class PairTable:
    """A fixed map from pairs of symbol ids to a 64-bit value, looked up for whole arrays at once.

    Open addressing: a lookup only repeats for the few pairs whose first slot holds another pair.
    ``NONE``, the largest value, stands for a pair that is not in the map.
    """

    NONE = np.iinfo(np.uint64).max

    def __init__(self, left, right, value):
        keys = (np.asarray(left, np.uint64) << np.uint64(32)) | np.asarray(right, np.uint64)
        bits = max(4, int(np.ceil(np.log2(max(1, len(keys)) * 4))))
        self._shift, self._mask = np.uint64(64 - bits), (1 << bits) - 1
        self._keys = np.full(1 << bits, self.NONE, np.uint64)
        self._values = np.full(1 << bits, self.NONE, np.uint64)
        slots, waiting = self._slot(keys), np.arange(len(keys))
        value = np.asarray(value, np.uint64)
        while len(waiting):
            free = self._values[slots[waiting]] == self.NONE
            first = np.zeros(len(waiting), bool)
            first[np.unique(slots[waiting], return_index=True)[1]] = True
            put = waiting[free & first]
            self._keys[slots[put]], self._values[slots[put]] = keys[put], value[put]
            waiting = waiting[~(free & first)]
            slots[waiting] = (slots[waiting] + 1) & self._mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _ODD) >> self._shift).view(np.int64)

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The value of each pair of non-negative 64-bit ids."""
        keys = ((left << 32) | right).view(np.uint64)
        slots = self._slot(keys)
        found = self._values.take(slots)
        odd = np.flatnonzero(self._keys.take(slots) != keys)
        odd = odd[found.take(odd) != self.NONE]
        while len(odd):
            slots[odd] = (slots[odd] + 1) & self._mask
            found[odd] = self._values[slots[odd]]
            odd = odd[(self._keys[slots[odd]] != keys[odd]) & (found[odd] != self.NONE)]
        return found

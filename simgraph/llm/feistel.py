"""Keyed permutations of the numbers below any size: Feistel rounds with cycle-walking."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np

from simgraph.llm.words import mix

ROUNDS = 8


class Permutation:
    """A keyed permutation of ``0 .. size-1`` that is the same on every machine.

    The rounds permute the next larger power of four; results outside the range are
    permuted again until they fall inside, which takes fewer than four rounds on average.
    """

    def __init__(self, key: bytes, size: int):
        self.size, self.half = size, max(1, ((size - 1).bit_length() + 1) // 2)
        self.keys = [hashlib.blake2b(key, digest_size=8, salt=r.to_bytes(2, "little"), person=str(size).encode()[-16:]).digest() for r in range(ROUNDS)]

    def _scramble(self, key: bytes, value: int) -> int:
        raw = value.to_bytes(self.half // 8 + 1, "little")
        return int.from_bytes(hashlib.blake2b(raw, key=key, digest_size=self.half // 8 + 1).digest(), "little") & ((1 << self.half) - 1)

    def _walk(self, value: int, keys: list[bytes]) -> int:
        while True:
            left, right = value >> self.half, value & ((1 << self.half) - 1)
            for key in keys:
                left, right = right, left ^ self._scramble(key, right)
            value = right << self.half | left  # the halves change places, so reversed keys undo the rounds
            if value < self.size:
                return value

    def __call__(self, value: int) -> int:
        return self._walk(value, self.keys)

    def inverse(self, value: int) -> int:
        return self._walk(value, self.keys[::-1])

    def successor(self, value: int, valid: Callable[[int], bool] = lambda _: True) -> int:
        """A permutation of the valid values without fixed points, if there are two at least.

        All values form one keyed cycle; the next valid one on it is the result.
        """
        place = self(value)
        while True:
            place = (place + 1) % self.size
            if valid(found := self.inverse(place)):
                return found

    def many(self, values: np.ndarray) -> np.ndarray:
        """Permute an array of numbers; another permutation than that of single calls.  ``size`` is 2^62 at most."""
        half, mask = np.uint64(self.half), np.uint64((1 << self.half) - 1)
        keys = [np.uint64(int.from_bytes(k, "little")) for k in self.keys]
        out = values.astype(np.uint64)
        todo = np.arange(len(out))
        while len(todo):
            left, right = out[todo] >> half, out[todo] & mask
            for key in keys:
                left, right = right, left ^ (mix(right + key) & mask)
            out[todo] = left << half | right
            todo = todo[out[todo] >= self.size]
        return out.astype(np.int64)

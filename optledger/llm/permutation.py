"""A keyed pseudorandom permutation of an integer range of any size, without a lookup table or a sort."""

import hashlib

import numpy as np

_ROUNDS = 8


class FeistelPermutation:
    """A permutation of `range(size)`, determined by `key`.

    A Feistel network permutes integers of an even bit width. An out-of-range result is fed back
    through the network until it is in range (cycle-walking; Black and Rogaway, 2002), which takes
    fewer than four iterations on average.
    """

    def __init__(self, size: int, key: str):
        self._size = size
        self._half_bits = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
        self._round_keys = np.frombuffer(
            hashlib.shake_256(key.encode()).digest(8 * _ROUNDS), "<u8"
        )

    def __call__(self, numbers: np.ndarray) -> np.ndarray:
        if len(numbers) and not 0 <= numbers.min() <= numbers.max() < self._size:
            raise ValueError(f"only numbers from 0 to {self._size - 1} are permuted")
        permuted = self._network(numbers.astype(np.uint64))
        while len(out_of_range := np.flatnonzero(permuted >= self._size)):
            permuted[out_of_range] = self._network(permuted[out_of_range])
        return permuted.astype(np.int64)

    def _network(self, numbers: np.ndarray) -> np.ndarray:
        mask = (np.uint64(1) << self._half_bits) - np.uint64(1)
        left = numbers >> self._half_bits
        right = numbers & mask
        for round_key in self._round_keys:
            left, right = right, left ^ (_mix64(right + round_key) & mask)
        return left << self._half_bits | right


def _mix64(bits: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    bits = (bits ^ bits >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ bits >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return bits ^ bits >> np.uint64(31)
